SELECT * EXCLUDE (delivery_date), min(delivery_date) AS first_delivery, count(*) AS copies
FROM log_events
GROUP BY ALL
