-- uses: known_user_plays
WITH latest_plays AS (
    FROM known_user_plays QUALIFY ts = max(ts) OVER (PARTITION BY userid)
), newest_songs AS (
    FROM song_records WHERE artist_id IS NOT NULL
    QUALIFY year = max(year) OVER (PARTITION BY artist_id)
), longest_songs AS (
    FROM newest_songs QUALIFY duration = max(duration) OVER (PARTITION BY artist_id)
), dated AS (
    SELECT 'users' AS table_name, userid::varchar AS key_value,
        min(delivery_date) AS first_delivery, firstname AS first_name, lastname AS last_name,
        gender, level
    FROM latest_plays GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'songs' AS table_name, song_id AS key_value, min(delivery_date) AS first_delivery,
        title, artist_id, year, duration
    FROM song_records GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, artist_id AS key_value, min(delivery_date) AS first_delivery,
        artist_name AS name, artist_location AS location, artist_latitude AS latitude,
        artist_longitude AS longitude
    FROM longest_songs GROUP BY ALL
)
SELECT table_name, key_value, first_delivery,
    CASE WHEN key_value IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY table_name, key_value
            ORDER BY first_delivery DESC, first_name, last_name, gender, level, title, artist_id,
                year, duration, name, location, latitude, longitude
        ) = 1 THEN 'kept'
        ELSE 'superseded' END AS outcome,
    * EXCLUDE (table_name, key_value, first_delivery)
FROM dated
