-- uses: songplays
SELECT (slot // 24)::smallint AS weekday, (slot % 24)::smallint AS hour, count(user_id) AS plays,
    count(*) FILTER (user_level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners
FROM range(168) AS grid(slot)
LEFT JOIN songplays ON slot = 24 * dayofweek(songplay_timestamp) + hour(songplay_timestamp)
GROUP BY slot
