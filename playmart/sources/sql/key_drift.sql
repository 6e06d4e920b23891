-- uses: json_records
WITH objects AS (
    SELECT source, delivery_date, doc FROM json_records WHERE doc IS NOT NULL
), expected AS (
    SELECT 'log_lines' AS source, list(json_path[4:-3]) AS keys FROM log_paths
    UNION ALL
    SELECT 'song_files', ['artist_id', 'artist_latitude', 'artist_location', 'artist_longitude',
                          'artist_name', 'duration', 'num_songs', 'song_id', 'title', 'year']
), deliveries AS (
    SELECT source, delivery_date, keys, count(*) AS records
    FROM objects JOIN expected USING (source)
    GROUP BY ALL
), entries AS (
    SELECT source, delivery_date, json_key, json_type(doc, '$."' || json_key || '"') AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS json_key FROM objects)
    UNION ALL
    SELECT source, delivery_date, unnest(keys), NULL FROM deliveries
)
SELECT source, delivery_date, json_key,
    CASE WHEN json_key IN keys THEN 'expected'
        WHEN lower(json_key) IN [lower(name) FOR name IN keys] THEN 'wrong_case'
        ELSE 'unknown' END AS status,
    records,
    count(kind) AS present,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind = 'VARCHAR') AS text_values,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values
FROM entries JOIN deliveries USING (source, delivery_date)
GROUP BY ALL
