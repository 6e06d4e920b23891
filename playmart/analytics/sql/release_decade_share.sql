-- uses: songplays
WITH decades AS (
    SELECT song_id, CASE WHEN max(year) > 0 THEN max(year)::int // 10 * 10 END AS decade
    FROM songs
    GROUP BY ALL
), counts AS (
    SELECT date_trunc('month', songplay_timestamp)::date AS month_start, decade, count(*) AS plays,
        count(DISTINCT song_id) AS songs
    FROM songplays JOIN decades USING (song_id)
    GROUP BY ALL
)
SELECT *, plays / sum(plays) OVER (PARTITION BY month_start) AS share FROM counts
