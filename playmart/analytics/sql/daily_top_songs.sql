-- uses: songplays
WITH daily AS (
    SELECT songplay_timestamp::date AS play_date, song_id, count(*) AS plays,
        count(DISTINCT user_id) AS listeners
    FROM songplays
    GROUP BY ALL
)
SELECT play_date,
    (row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song_id))::int AS position,
    song_id, (SELECT min(title) FROM songs WHERE song_id = daily.song_id) AS title, plays, listeners
FROM daily
QUALIFY position <= 10
