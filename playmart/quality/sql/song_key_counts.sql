-- uses: songs
SELECT song_id, count(*) FILTER (song_id IS NOT NULL) AS num_song_ids FROM songs GROUP BY ALL
