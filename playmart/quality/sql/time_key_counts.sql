-- uses: times
SELECT start_time, count(*) FILTER (start_time IS NOT NULL) AS num_start_times
FROM times
GROUP BY ALL
