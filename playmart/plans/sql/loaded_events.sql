-- uses: typed_log_lines
SELECT * EXCLUDE (file_path, line_no) FROM typed_log_lines
