-- uses: known_user_plays
WITH entering AS (
    SELECT userid, min(ts) AS entered
    FROM known_user_plays
    WHERE level = 'free' AND ts IS NOT NULL
    GROUP BY ALL
), viewing AS (
    SELECT *, (SELECT min(ts) FROM log_events
               WHERE userid = entering.userid AND page = 'Upgrade' AND ts >= entered) AS viewed
    FROM entering
), upgrading AS (
    SELECT *, (SELECT min(ts) FROM log_events
               WHERE userid = viewing.userid AND page = 'ConfirmUpgrade' AND ts >= viewed) AS paid
    FROM viewing
)
SELECT date_trunc('week', entered)::date AS week_start, count(*) AS free_users,
    count(viewed) AS viewed_users, count(paid) AS upgraded_users,
    median((epoch_us(paid) - epoch_us(entered)) / 3600e6) AS median_hours
FROM upgrading
GROUP BY ALL
