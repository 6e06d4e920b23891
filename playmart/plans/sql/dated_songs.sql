SELECT song_id, title, artist_id, year, duration, min(delivery_date) AS first_delivery
FROM song_records
GROUP BY ALL
