-- uses: artists
SELECT artist_id, count(*) AS num_artist_ids FROM artists GROUP BY ALL
