-- uses: users, times, songplays
SELECT songplay_timestamp, user_id, user_level, song_id, artists.artist_id, session_id, gender,
    level AS current_level, title, songs.year AS song_year, duration, name AS artist_name,
    artists.location AS artist_location, hour, week, weekday
FROM songplays
JOIN users USING (user_id)
JOIN songs USING (song_id)
JOIN artists ON artists.artist_id = songplays.artist_id
JOIN times ON start_time = songplay_timestamp
