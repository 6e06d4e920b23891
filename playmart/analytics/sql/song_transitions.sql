-- uses: songplays
WITH moments AS (
    SELECT user_id, session_id, songplay_timestamp AS ts, min(song_id) AS song_id
    FROM songplays
    WHERE session_id IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT song_id AS from_song_id,
        lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY ts) AS to_song_id
    FROM moments
)
SELECT *, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_song_id) AS probability
FROM steps
WHERE to_song_id IS NOT NULL
GROUP BY from_song_id, to_song_id
