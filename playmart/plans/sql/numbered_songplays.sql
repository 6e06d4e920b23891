-- uses: songplays
SELECT row_number() OVER (
    ORDER BY songplay_timestamp, user_id, user_level NULLS FIRST, song_id, artist_id,
        session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST
) - 1 AS songplay_id, *
FROM songplays
