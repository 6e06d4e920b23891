-- uses: logged_plays, artists, songs
WITH searched AS (
    SELECT *, EXISTS (FROM artists WHERE name = artist) AS has_artist,
        EXISTS (FROM songs WHERE title = song AND duration = length AND song_id IS NOT NULL)
            AS has_song
    FROM logged_plays
), counted AS (
    SELECT delivery_date, CASE
        WHEN userid IS NULL THEN 'no_user'
        WHEN ts IS NULL THEN 'no_time'
        WHEN has_artist AND has_song THEN 'matched'
        WHEN has_artist THEN 'song_not_found'
        WHEN has_song THEN 'artist_not_found'
        ELSE 'neither_found' END AS outcome, count(*) AS plays
    FROM searched
    GROUP BY ALL
)
SELECT *, plays / sum(plays) OVER (PARTITION BY delivery_date) AS share FROM counted
