-- uses: users
SELECT user_id, count(*) AS num_user_ids FROM users GROUP BY ALL
