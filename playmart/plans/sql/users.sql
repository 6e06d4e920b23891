-- uses: dated_users
SELECT * EXCLUDE (last_play_ts) FROM dated_users
