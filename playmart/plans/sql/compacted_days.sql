-- uses: days_touched
SELECT play_date, rows_after AS row_count, 1::bigint AS folders, action = 'restated' AS compacted
FROM days_touched
