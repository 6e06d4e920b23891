-- uses: json_records
-- One row per JSON object and staging column: the value as text, and whether it is refused.
WITH declared AS (
    SELECT 'log_lines' AS source, column_no, json_path[4:-3] AS json_key,
        ['artist', 'auth', 'firstname', 'gender', 'iteminsession', 'lastname', 'length', 'level',
         'location', 'method', 'page', 'registration', 'sessionid', 'song', 'status', 'ts',
         'useragent', 'userid'][column_no] AS column_name
    FROM log_paths
    UNION ALL
    SELECT 'song_files', column_no, column_name, column_name
    FROM unnest(['artist_id', 'artist_latitude', 'artist_location', 'artist_longitude',
                 'artist_name', 'duration', 'num_songs', 'song_id', 'title', 'year'])
        WITH ORDINALITY AS listed(column_name, column_no)
), cells AS (
    SELECT source, file_path, line_no, column_no, column_name,
        json_extract_string(doc, '$."' || json_key || '"') AS raw, try_cast(raw AS double) AS num
    FROM json_records JOIN declared USING (source)
    WHERE doc IS NOT NULL
)
SELECT *, coalesce(raw <> '', false) AND NOT coalesce(CASE
    WHEN column_name IN ('length', 'artist_latitude', 'artist_longitude', 'duration')
        THEN isfinite(num)
    WHEN column_name IN ('iteminsession', 'status', 'num_songs', 'year')
        THEN num = floor(num) AND num BETWEEN -32768 AND 32767
    WHEN column_name IN ('sessionid', 'userid')
        THEN num = floor(num) AND try_cast(raw AS bigint) IS NOT NULL
    WHEN column_name = 'ts'
        THEN num = floor(num) AND num BETWEEN -62135596800000 AND 253402300799999
    ELSE true END, false) AS refused
FROM cells
