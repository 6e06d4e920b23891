-- The artists dimension as it would be built on each day that matters.
WITH days AS (
    SELECT delivery_date AS day FROM log_events
    UNION SELECT delivery_date FROM song_records
    UNION SELECT DATE '2018-12-31'
), newest AS (
    FROM days JOIN song_records ON delivery_date <= day
    WHERE artist_id IS NOT NULL
    QUALIFY year = max(year) OVER (PARTITION BY day, artist_id)
)
SELECT DISTINCT day, artist_id, artist_name AS name, artist_location AS location,
    artist_latitude AS latitude, artist_longitude AS longitude
FROM newest
QUALIFY duration = max(duration) OVER (PARTITION BY day, artist_id)
