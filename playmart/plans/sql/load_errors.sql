-- uses: json_objects
SELECT source, file_path, line_no, if(doc IS NULL, 'malformed', 'bad_value') AS reason,
    first_refused AS column_name, body
FROM json_records LEFT JOIN json_objects USING (source, file_path, line_no)
WHERE doc IS NULL OR first_refused IS NOT NULL
