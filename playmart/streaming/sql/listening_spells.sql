-- uses: known_user_plays
WITH marked AS (
    SELECT userid, ts,
        ts > lag(ts) OVER (PARTITION BY userid ORDER BY ts) + INTERVAL 30 MINUTE AS after_silence
    FROM known_user_plays
    WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY userid ORDER BY ts) AS spell
    FROM marked
)
SELECT userid, min(ts) AS spell_start, max(ts) AS spell_end, count(*) AS plays
FROM numbered
GROUP BY userid, spell
