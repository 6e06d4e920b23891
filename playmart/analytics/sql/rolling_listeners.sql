-- uses: known_user_plays
WITH active AS (SELECT DISTINCT userid, ts::date AS day FROM known_user_plays)
SELECT play_date, count(DISTINCT userid) FILTER (day = play_date) AS listeners_1d,
    count(DISTINCT userid) FILTER (day > play_date - 7) AS listeners_7d,
    count(DISTINCT userid) AS listeners_28d, listeners_1d / listeners_28d AS stickiness
FROM (SELECT DISTINCT day AS play_date FROM active)
JOIN active ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
