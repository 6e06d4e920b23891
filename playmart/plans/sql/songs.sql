-- uses: dated_songs
SELECT * EXCLUDE (first_delivery) FROM dated_songs
