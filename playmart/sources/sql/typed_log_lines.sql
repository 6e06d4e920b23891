-- uses: mapped_log_values
SELECT * REPLACE (
    try_cast(iteminsession AS smallint) AS iteminsession,
    try_cast(length AS double) AS length,
    try_cast(sessionid AS bigint) AS sessionid,
    try_cast(status AS smallint) AS status,
    epoch_ms(try_cast(ts AS bigint)) AS ts,
    try_cast(userid AS bigint) AS userid
)
FROM mapped_log_values
SEMI JOIN (FROM json_objects WHERE source = 'log_lines' AND first_refused IS NULL)
    USING (file_path, line_no)
