-- uses: logged_plays
WITH counts AS (
    SELECT window_start, artist, song, count(*) AS plays
    FROM (
        SELECT time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
            artist, song
        FROM logged_plays
        WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    )
    GROUP BY ALL
), gains AS (
    SELECT this.*, this.plays - coalesce(earlier.plays, 0) AS gain
    FROM counts AS this LEFT JOIN counts AS earlier
        ON earlier.artist = this.artist AND earlier.song = this.song
        AND earlier.window_start = this.window_start - INTERVAL 24 HOUR
)
SELECT window_start, (row_number() OVER ranking)::int AS position, artist, song, plays, gain
FROM gains
WHERE gain > 0
WINDOW ranking AS (PARTITION BY window_start ORDER BY gain DESC, artist, song)
QUALIFY position <= 10
