-- uses: users, songplays
WITH played AS (
    SELECT *, date_trunc('month', songplay_timestamp)::date AS month_start,
        (SELECT min(gender) FROM users WHERE user_id = play.user_id) AS gender
    FROM songplays AS play
)
SELECT grouping(month_start, user_level, gender)::int AS rolled_up, month_start, user_level, gender,
    count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM played
GROUP BY CUBE (month_start, user_level, gender)
HAVING plays > 0
