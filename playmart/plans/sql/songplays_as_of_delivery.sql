-- uses: known_user_plays, daily_artists, dated_songs
SELECT ts AS songplay_timestamp, userid::varchar AS user_id, level AS user_level, song_id,
    known.artist_id, sessionid AS session_id, play.location, useragent AS user_agent, delivery_date
FROM known_user_plays AS play
JOIN daily_artists AS known ON artist = name AND day = delivery_date
JOIN dated_songs ON song = title AND length = duration AND first_delivery <= delivery_date
WHERE ts IS NOT NULL AND song_id IS NOT NULL
