-- uses: known_user_plays
WITH moments AS (
    SELECT userid, ts, max(level) AS level
    FROM known_user_plays
    WHERE ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM moments QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid, (row_number() OVER by_time)::int AS version, level, ts AS valid_from,
    lead(ts) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY userid ORDER BY ts)
