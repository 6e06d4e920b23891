-- Every archived record that is not blank; doc is its body if that is one JSON object.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
FROM (
    SELECT 'log_lines' AS source, file_path, line_no, delivery_date, body FROM log_lines
    UNION ALL
    SELECT 'song_files', file_path, 1, delivery_date, body FROM song_files
)
WHERE regexp_matches(body, '\S')
