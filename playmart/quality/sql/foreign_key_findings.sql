-- uses: users, times, songplays
WITH checked AS (
    SELECT 'songplays' AS child_table, 'users' AS parent_table, user_id AS child_key,
        (SELECT count(*) FROM users WHERE user_id = child.user_id) AS parents
    FROM songplays AS child
    UNION ALL
    SELECT 'songplays', 'songs', song_id, (SELECT count(*) FROM songs WHERE song_id = child.song_id)
    FROM songplays AS child
    UNION ALL
    SELECT 'songplays', 'artists', artist_id,
        (SELECT count(*) FROM artists WHERE artist_id = child.artist_id)
    FROM songplays AS child
    UNION ALL
    SELECT 'songplays', 'times', songplay_timestamp::varchar,
        (SELECT count(*) FROM times WHERE start_time = child.songplay_timestamp)
    FROM songplays AS child
    UNION ALL
    SELECT 'songs', 'artists', artist_id,
        (SELECT count(*) FROM artists WHERE artist_id = child.artist_id)
    FROM songs AS child
    UNION ALL
    SELECT 'songplays', unnest(['users', 'songs', 'artists', 'times']), NULL, 0
    UNION ALL
    SELECT 'songs', 'artists', NULL, 0
)
SELECT child_table, parent_table, count(child_key) AS checked_rows,
    count(child_key) FILTER (parents = 0) AS orphan_rows,
    count(DISTINCT child_key) FILTER (parents = 0) AS orphan_keys,
    count(child_key) FILTER (parents > 1) AS ambiguous_rows
FROM checked
GROUP BY ALL
