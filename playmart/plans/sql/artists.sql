-- uses: artist_leaders
SELECT * EXCLUDE (year, duration) FROM artist_leaders WHERE duration IS NOT NULL
