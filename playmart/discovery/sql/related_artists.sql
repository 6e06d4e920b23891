-- uses: session_artists
WITH pairs AS (
    SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS shared_sessions,
        count(*) / (min(a.visits) + min(b.visits) - count(*)) AS similarity
    FROM session_artists AS a JOIN session_artists AS b USING (visit)
    WHERE a.artist_id <> b.artist_id
    GROUP BY ALL
)
SELECT artist_id, (row_number() OVER ranking)::int AS position, * EXCLUDE (artist_id)
FROM pairs
WHERE shared_sessions >= 2
WINDOW ranking AS (PARTITION BY artist_id ORDER BY similarity DESC, related_artist_id)
QUALIFY position <= 10
