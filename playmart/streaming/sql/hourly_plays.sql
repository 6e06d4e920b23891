-- uses: logged_plays
SELECT date_trunc('hour', ts) AS hour_start, level, count(*) AS plays,
    count(DISTINCT userid) AS listeners
FROM logged_plays
WHERE delivery_date - ts::date <= 3
GROUP BY ALL
