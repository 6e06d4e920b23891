-- uses: songplays
WITH paid AS (
    SELECT date_trunc('month', songplay_timestamp)::date AS month_start, artist_id,
        count(*) OVER (PARTITION BY month_start) AS month_plays,
        count(*) OVER (PARTITION BY month_start, user_id) AS user_plays,
        count(DISTINCT user_id) OVER (PARTITION BY month_start) AS subscribers
    FROM songplays
    WHERE user_level = 'paid'
)
SELECT month_start, artist_id, count(*) AS plays, count(*) / min(month_plays) AS play_share,
    sum(1 / user_plays) / min(subscribers) AS listener_share
FROM paid
GROUP BY ALL
