-- uses: logged_plays
WITH missing AS (
    SELECT artist, song, length, count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM logged_plays ANTI JOIN song_records ON title = song AND duration = length
    WHERE song IS NOT NULL AND length IS NOT NULL
    GROUP BY ALL
)
SELECT missing.*, first(duration ORDER BY abs(duration - length), duration) AS nearest_duration
FROM missing LEFT JOIN song_records ON title = song AND duration IS NOT NULL
GROUP BY ALL
