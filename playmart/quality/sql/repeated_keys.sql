-- uses: users, songs, artists, times
SELECT table_name, key_value, count(key_value) AS key_rows
FROM (
    SELECT 'users' AS table_name, user_id AS key_value FROM users
    UNION ALL SELECT 'songs', song_id FROM songs
    UNION ALL SELECT 'artists', artist_id FROM artists
    UNION ALL SELECT 'times', start_time::varchar FROM times
)
GROUP BY ALL
HAVING key_rows > 1
