-- uses: known_user_plays
WITH spans AS (
    SELECT userid, sessionid, min(ts) AS started, max(ts) AS ended FROM known_user_plays GROUP BY ALL
)
SELECT this.*, count(*) AS overlap_count
FROM spans AS this JOIN spans AS other USING (userid)
WHERE other.sessionid <> this.sessionid AND other.started <= this.ended
    AND other.ended >= this.started
GROUP BY ALL
