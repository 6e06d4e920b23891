-- uses: songplays
SELECT song_id, artist_id,
    (SELECT min(artist_id) FROM songs WHERE song_id = play.song_id) AS catalog_artist_id,
    count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays AS play ANTI JOIN songs USING (song_id, artist_id)
GROUP BY song_id, artist_id
