SELECT artist_id, year, max(duration) AS longest_duration, max(delivery_date) AS last_delivery
FROM song_records
WHERE artist_id IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
