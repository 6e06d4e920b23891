WITH agents AS (
    SELECT *, replace(useragent, '"', '') AS agent, nullif(strpos(agent, '/'), 0) AS slash,
        substr(agent, nullif(strpos(agent, '; '), 0) + 2) AS tail
    FROM log_events
)
SELECT left(agent, slash - 1) AS client,
    CASE WHEN slash > 0 THEN split_part(substr(agent, slash + 1), ' ', 1) END AS client_version,
    left(tail, nullif(strpos(tail, ')'), 0) - 1) AS device,
    count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
    count(DISTINCT userid) AS accounts, count(*) FILTER (status >= 400) / count(*) AS error_rate
FROM agents
GROUP BY ALL
