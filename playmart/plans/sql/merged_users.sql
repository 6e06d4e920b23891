-- uses: dated_users, users
WITH earlier AS (
    SELECT DISTINCT userid::varchar AS user_id, firstname, lastname, gender, level
    FROM known_user_plays
    WHERE delivery_date < DATE '2019-01-01'
    QUALIFY ts = max(ts) OVER (PARTITION BY userid)
), differing AS (
    (FROM earlier EXCEPT FROM users) UNION ALL (FROM users EXCEPT FROM earlier)
)
SELECT *, CASE
    WHEN user_id NOT IN (SELECT user_id FROM earlier) THEN 'inserted'
    WHEN user_id IN (SELECT user_id FROM differing) THEN 'updated'
    ELSE 'unchanged' END AS change
FROM dated_users
