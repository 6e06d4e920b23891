-- uses: songplays
SELECT title AS song_title
FROM songs JOIN songplays USING (song_id)
WHERE songplay_timestamp::date = DATE '2018-11-22'
