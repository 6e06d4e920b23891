WITH requests AS (
    SELECT *, min(ts) OVER visit AS started, max(ts) OVER visit AS ended
    FROM log_events
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
    WINDOW visit AS (PARTITION BY userid, sessionid)
)
SELECT userid, sessionid, started, ended, (epoch_us(ended) - epoch_us(started)) / 1e6 AS seconds,
    count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
    min(page) FILTER (ts = started) AS entry_page, min(page) FILTER (ts = ended) AS exit_page
FROM requests
GROUP BY ALL
