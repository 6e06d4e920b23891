-- uses: logged_plays
SELECT ts AS start_time, hour(ts)::smallint AS hour, day(ts)::smallint AS day,
    weekofyear(ts)::smallint AS week, month(ts)::smallint AS month, year(ts)::smallint AS year,
    dayofweek(ts)::smallint AS weekday
FROM (SELECT DISTINCT ts FROM logged_plays)
