-- uses: known_user_plays
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY userid) AS size
    FROM (SELECT DISTINCT userid, artist, song FROM known_user_plays)
    WHERE artist IS NOT NULL AND song IS NOT NULL
    QUALIFY size >= 10
)
SELECT a.userid AS userid_a, b.userid AS userid_b, count(*) AS shared_songs,
    count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
FROM heard AS a JOIN heard AS b USING (artist, song)
WHERE a.userid < b.userid
GROUP BY ALL
HAVING similarity >= 0.5
