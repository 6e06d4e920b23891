-- uses: songplays
WITH points AS (
    SELECT artist_id, floor(latitude)::int AS lat_cell, floor(longitude)::int AS lon_cell
    FROM artists
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY latitude, longitude) = 1
)
SELECT lat_cell, lon_cell, count(DISTINCT artist_id) AS artists, count(user_id) AS plays,
    count(DISTINCT user_id) AS listeners
FROM (SELECT DISTINCT artist_id FROM artists)
LEFT JOIN points USING (artist_id)
LEFT JOIN songplays USING (artist_id)
GROUP BY ALL
