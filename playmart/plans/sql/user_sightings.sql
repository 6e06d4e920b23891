-- uses: known_user_plays
SELECT userid::varchar AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
    ts AS last_play_ts
FROM known_user_plays
WHERE ts IS NOT NULL
