-- uses: known_user_plays
WITH arrivals AS (
    SELECT song_id, title, duration, min(delivery_date) AS arrived
    FROM song_records
    WHERE song_id IS NOT NULL
    GROUP BY ALL
)
SELECT userid, sessionid, ts, song_id, delivery_date AS play_delivery,
    (arrived - delivery_date)::int AS days_waited
FROM known_user_plays JOIN arrivals ON title = song AND duration = length
WHERE ts IS NOT NULL AND days_waited BETWEEN 1 AND 7
