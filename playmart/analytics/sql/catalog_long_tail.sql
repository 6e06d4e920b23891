-- uses: songplays
WITH counts AS (
    SELECT song_id, count(user_id) AS plays
    FROM (SELECT DISTINCT song_id FROM songs WHERE song_id IS NOT NULL)
    LEFT JOIN songplays USING (song_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS position,
    sum(plays) OVER ranking / nullif(sum(plays) OVER (), 0) AS cumulative_share
FROM counts
WINDOW ranking AS (ORDER BY plays DESC, song_id)
