-- uses: load_errors
WITH archived AS (
    SELECT 'log_lines' AS source, file_path, line_no, delivery_date FROM log_lines
    UNION ALL
    SELECT 'song_files', file_path, 1, delivery_date FROM song_files
)
SELECT source, archived.delivery_date, count(DISTINCT file_path) AS files,
    count(json_records.body) AS records, count(reason) AS bad_records,
    bad_records = 0 AS committed, if(bad_records = 0, records, 0) AS rows_staged
FROM archived
LEFT JOIN json_records USING (source, file_path, line_no)
LEFT JOIN load_errors USING (source, file_path, line_no)
GROUP BY source, archived.delivery_date
