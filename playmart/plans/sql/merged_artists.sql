-- uses: artists, daily_artists
WITH earlier AS (
    SELECT * EXCLUDE (day) FROM daily_artists WHERE day = DATE '2018-12-31'
), differing AS (
    (FROM earlier EXCEPT FROM artists) UNION ALL (FROM artists EXCEPT FROM earlier)
)
SELECT *, CASE
    WHEN artist_id NOT IN (SELECT artist_id FROM earlier) THEN 'inserted'
    WHEN artist_id IN (SELECT artist_id FROM differing) THEN 'updated'
    ELSE 'unchanged' END AS change
FROM artists
UNION ALL BY NAME
SELECT DISTINCT artist_id, 'deleted' AS change FROM earlier ANTI JOIN artists USING (artist_id)
