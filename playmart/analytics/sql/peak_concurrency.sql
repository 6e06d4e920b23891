-- uses: logged_plays
WITH runs AS (
    SELECT ts, ts + to_seconds(ceil(length)) AS ends
    FROM logged_plays
    WHERE ts IS NOT NULL AND length > 0 AND length <= 86400
), swept AS (
    SELECT *, sum(change) OVER (ORDER BY ts) AS running
    FROM (SELECT ts, 1 AS change FROM runs UNION ALL SELECT ends, -1 FROM runs)
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS plays_started,
    max(running)::bigint AS peak_plays, first(ts ORDER BY running DESC, ts) AS peak_at
FROM swept
WHERE change = 1
GROUP BY ALL
