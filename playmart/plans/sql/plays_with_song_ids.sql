-- uses: logged_plays, songs
SELECT ts, userid, artist, song, length, song_id
FROM logged_plays JOIN songs ON song = title AND length = duration
