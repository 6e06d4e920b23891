-- uses: known_user_plays, artists, songs
SELECT ts AS songplay_timestamp, userid::varchar AS user_id, level AS user_level, song_id,
    artists.artist_id, sessionid AS session_id, play.location, useragent AS user_agent
FROM known_user_plays AS play
JOIN artists ON artist = name
JOIN songs ON song = title AND length = duration
