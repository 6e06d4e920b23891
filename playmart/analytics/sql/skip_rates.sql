-- uses: judged_listens
SELECT artist, song, count(*) AS judged, count(*) FILTER (listen.skipped) AS skipped,
    count(*) FILTER (listen.skipped) / count(*) AS skip_rate
FROM judged_listens AS listen
GROUP BY artist, song
