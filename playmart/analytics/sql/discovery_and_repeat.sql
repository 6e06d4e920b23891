-- uses: songplays
WITH dated AS (
    SELECT user_id, artist_id, songplay_timestamp::date AS day,
        min(day) OVER (PARTITION BY user_id, artist_id) AS discovered
    FROM songplays
)
SELECT artist_id, date_trunc('week', discovered)::date AS week_start,
    count(DISTINCT user_id) AS new_listeners,
    count(DISTINCT user_id) FILTER (day - discovered BETWEEN 1 AND 14) AS returned,
    returned / new_listeners AS return_rate
FROM dated
GROUP BY artist_id, week_start
