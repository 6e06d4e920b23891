-- uses: known_user_plays
WITH weeks AS (
    SELECT userid, date_trunc('week', ts)::date AS week,
        min(week) OVER (PARTITION BY userid) AS cohort_week
    FROM known_user_plays
    WHERE ts IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT userid) AS cohort_users FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_since,
    count(DISTINCT userid) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
