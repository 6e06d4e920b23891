-- uses: known_user_plays, artists, songs
WITH logged AS (
    SELECT artist, song, length, count(*) AS plays,
        (SELECT count(*) FROM artists WHERE name = artist) AS artist_rows,
        (SELECT count(song_id) FROM songs WHERE title = song AND duration = length) AS song_rows
    FROM known_user_plays
    WHERE ts IS NOT NULL
    GROUP BY artist, song, length
)
SELECT *, plays * (artist_rows * song_rows - 1) AS extra_fact_rows
FROM logged
WHERE artist_rows * song_rows > 1
