-- uses: logged_plays, artists
SELECT ts, userid, artist, song, artist_id FROM logged_plays JOIN artists ON artist = name
