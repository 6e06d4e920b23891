-- uses: logged_plays
SELECT DISTINCT userid, sessionid, iteminsession, ts, artist, song, length
FROM logged_plays
WHERE ts IS NOT NULL
