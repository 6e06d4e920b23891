-- uses: users, songs, artists, times
WITH counts AS (
    SELECT 'users' AS table_name, count(user_id) AS n FROM users GROUP BY user_id
    UNION ALL SELECT 'songs', count(song_id) FROM songs GROUP BY song_id
    UNION ALL SELECT 'artists', count(artist_id) FROM artists GROUP BY artist_id
    UNION ALL SELECT 'times', count(start_time) FROM times GROUP BY start_time
    UNION ALL SELECT unnest(['users', 'songs', 'artists', 'times']), 0
)
SELECT table_name, count(*) FILTER (n > 0) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, sum(greatest(n - 1, 0))::bigint AS surplus_rows
FROM counts
GROUP BY ALL
