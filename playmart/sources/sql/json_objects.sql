-- uses: json_cells
SELECT source, file_path, line_no,
    map_from_entries(list((column_name, raw))) AS v,
    arg_min(column_name, column_no) FILTER (refused) AS first_refused
FROM json_cells
GROUP BY ALL
