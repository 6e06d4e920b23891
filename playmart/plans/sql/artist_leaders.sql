WITH newest AS (
    FROM song_records
    WHERE artist_id IS NOT NULL
    QUALIFY year = max(year) OVER (PARTITION BY artist_id)
)
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
    artist_latitude AS latitude, artist_longitude AS longitude, year, duration
FROM newest
QUALIFY duration IS NOT DISTINCT FROM max(duration) OVER (PARTITION BY artist_id)
