WITH cells AS (
    SELECT 'log_events' AS table_name, column_name, cell, 1 AS present
    FROM (SELECT COLUMNS(*)::varchar FROM log_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_records', column_name, cell, 1
    FROM (SELECT COLUMNS(*)::varchar FROM song_records)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('log_events', 'song_records') AND column_name <> 'delivery_date'
)
SELECT table_name, column_name, count(present) AS row_count,
    count(present) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS empty_count,
    CASE WHEN is_text THEN max(length(cell))::int END AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
