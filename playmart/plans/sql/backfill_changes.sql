-- uses: songplays, daily_artists
WITH earlier AS (
    SELECT ts, userid::varchar, level, song_id, known.artist_id, sessionid, play.location, useragent
    FROM known_user_plays AS play
    JOIN daily_artists AS known ON artist = name AND day = DATE '2018-12-31'
    JOIN dated_songs ON song = title AND length = duration AND first_delivery <= day
    WHERE ts IS NOT NULL AND song_id IS NOT NULL
)
SELECT * EXCLUDE (is_after), count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after
FROM (SELECT *, true AS is_after FROM songplays UNION ALL SELECT *, false FROM earlier)
GROUP BY ALL
HAVING rows_before <> rows_after
