-- uses: known_user_plays, artists, songs
SELECT ts::date AS play_date, count(*) FILTER (delivery_date < DATE '2019-01-01') AS rows_before,
    count(*) AS rows_after,
    CASE rows_before WHEN 0 THEN 'created' WHEN rows_after THEN 'untouched' ELSE 'restated' END
        AS action
FROM known_user_plays
JOIN artists ON artist = name
JOIN songs ON song = title AND length = duration
WHERE ts IS NOT NULL AND song_id IS NOT NULL
GROUP BY play_date
