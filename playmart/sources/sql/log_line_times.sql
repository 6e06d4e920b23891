-- uses: json_cells
SELECT file_path, line_no, raw AS epoch_millis,
    epoch_ms(CASE WHEN NOT refused THEN try_cast(raw AS bigint) END) AS ts
FROM json_cells
WHERE column_name = 'ts'
