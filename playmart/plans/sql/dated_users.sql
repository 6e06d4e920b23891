-- uses: user_sightings
SELECT DISTINCT * FROM user_sightings
QUALIFY last_play_ts = max(last_play_ts) OVER (PARTITION BY user_id)
