WITH RECURSIVE credited AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_records
    WHERE artist_id IS NOT NULL
), reachable(artist_id, other) AS (
    SELECT artist_id, artist_id FROM credited
    UNION
    SELECT reachable.artist_id, namesake.artist_id
    FROM reachable
    JOIN credited ON credited.artist_id = reachable.other
    JOIN credited AS namesake USING (name)
)
SELECT artist_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
