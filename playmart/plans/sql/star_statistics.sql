-- uses: users, times, songplays
SELECT 'users' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS distinct_keys,
    5 * count(*) - count(user_id) - count(first_name) - count(last_name) - count(gender)
        - count(level) AS null_cells
FROM users
UNION ALL
SELECT 'songs', count(*), count(DISTINCT song_id),
    5 * count(*) - count(song_id) - count(title) - count(artist_id) - count(year) - count(duration)
FROM songs
UNION ALL
SELECT 'artists', count(*), count(DISTINCT artist_id),
    5 * count(*) - count(artist_id) - count(name) - count(location) - count(latitude)
        - count(longitude)
FROM artists
UNION ALL
SELECT 'times', count(*), count(DISTINCT start_time), 7 * (count(*) - count(start_time))
FROM times
UNION ALL
SELECT 'songplays', count(*), count(*),
    4 * count(*) - count(user_level) - count(session_id) - count(location) - count(user_agent)
FROM songplays
