SELECT * EXCLUDE (delivery_date) FROM log_events
