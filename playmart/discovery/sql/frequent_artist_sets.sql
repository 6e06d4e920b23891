-- uses: session_artists
WITH held AS (
    SELECT *, max(visit) OVER () AS total, visits / total AS alone FROM session_artists
), together AS (
    SELECT a.artist_id AS artist_1, b.artist_id AS artist_2, NULL::varchar AS artist_3, a.total,
        a.alone * b.alone AS by_chance
    FROM held AS a JOIN held AS b USING (visit)
    WHERE a.artist_id < b.artist_id
    UNION ALL
    SELECT a.artist_id, b.artist_id, c.artist_id, a.total, a.alone * b.alone * c.alone
    FROM held AS a JOIN held AS b USING (visit) JOIN held AS c USING (visit)
    WHERE a.artist_id < b.artist_id AND b.artist_id < c.artist_id
)
SELECT artist_1, artist_2, artist_3, count(*) AS sessions, count(*) / min(total) AS support,
    count(*) / min(total) / min(by_chance) AS lift
FROM together
GROUP BY ALL
HAVING sessions >= 3 AND 1000 * sessions >= min(total)
