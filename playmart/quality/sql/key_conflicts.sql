-- uses: users, songs, artists
WITH cells AS (
    SELECT 'users' AS table_name, user_id AS key_value,
        unnest(['first_name', 'last_name', 'gender', 'level']) AS column_name,
        unnest([first_name, last_name, gender, level]) AS cell
    FROM users
    UNION ALL
    SELECT 'songs', song_id, unnest(['title', 'artist_id', 'year', 'duration']),
        unnest([title, artist_id, year::varchar, duration::varchar])
    FROM songs
    UNION ALL
    SELECT 'artists', artist_id, unnest(['name', 'location', 'latitude', 'longitude']),
        unnest([name, location, latitude::varchar, longitude::varchar])
    FROM artists
)
SELECT table_name, key_value, column_name, count(*) AS key_rows,
    count(DISTINCT [cell]) AS distinct_values
FROM cells
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
