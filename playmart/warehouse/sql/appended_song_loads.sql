SELECT * EXCLUDE (delivery_date),
    CASE WHEN delivery_date < DATE '2019-01-01' THEN 'earlier' ELSE 'later' END AS "load"
FROM song_records
