-- uses: known_user_plays
WITH listens AS (
    SELECT DISTINCT userid, sessionid, ts, artist, song
    FROM known_user_plays
    WHERE artist IS NOT NULL AND song IS NOT NULL
)
SELECT this.*, later.ts < this.ts + INTERVAL 30 SECOND AS skipped
FROM listens AS this ASOF JOIN listens AS later
    ON this.userid = later.userid AND this.sessionid = later.sessionid AND this.ts < later.ts
