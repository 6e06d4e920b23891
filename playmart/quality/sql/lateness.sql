WITH arrivals AS (
    SELECT ts::date AS event_date, (delivery_date - ts::date)::int AS days_late, count(*) AS events
    FROM log_events
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(events) OVER (PARTITION BY event_date ORDER BY days_late)
    / sum(events) OVER (PARTITION BY event_date) AS complete_share
FROM arrivals
