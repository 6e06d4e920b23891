-- uses: json_objects
SELECT source,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN first_refused IS NULL THEN 'good'
        ELSE 'bad_value' END AS outcome,
    first_refused AS column_name, count(*) AS records
FROM json_records LEFT JOIN json_objects USING (source, file_path, line_no)
GROUP BY ALL
