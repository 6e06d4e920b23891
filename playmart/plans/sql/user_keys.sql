-- uses: known_user_plays
SELECT DISTINCT userid, userid::varchar AS user_id FROM known_user_plays
