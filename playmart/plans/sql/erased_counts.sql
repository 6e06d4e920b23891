-- uses: users, songplays
WITH dormant AS (
    SELECT userid::varchar AS account FROM log_events
    WHERE userid IS NOT NULL
    GROUP BY userid HAVING max(delivery_date) < '2019-01-01'
), owned AS (
    SELECT 'staging_events' AS table_name, userid::varchar AS account FROM log_events
    UNION ALL SELECT 'users', user_id FROM users
    UNION ALL SELECT 'songplays', user_id FROM songplays
), moments AS (
    SELECT ts, bool_or(account IS NULL) AS stays
    FROM log_events LEFT JOIN dormant ON account = userid::varchar
    WHERE page = 'NextSong'
    GROUP BY ts
)
SELECT table_name, count(*) AS rows_before, count(*) - count(dormant.account) AS rows_after,
    count(DISTINCT owned.account) AS accounts_before,
    accounts_before - count(DISTINCT dormant.account) AS accounts_after
FROM owned LEFT JOIN dormant ON owned.account = dormant.account
GROUP BY table_name
UNION ALL
SELECT 'times', count(*), count(*) FILTER (stays), NULL, NULL FROM moments
