-- uses: songplays
SELECT dense_rank() OVER (ORDER BY user_id, session_id) AS visit, artist_id,
    count(*) OVER (PARTITION BY artist_id) AS visits
FROM (SELECT DISTINCT user_id, session_id, artist_id FROM songplays WHERE session_id IS NOT NULL)
