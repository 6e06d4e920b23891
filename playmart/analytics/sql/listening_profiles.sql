-- uses: songplays
WITH days AS (
    SELECT DISTINCT user_id, songplay_timestamp::date AS day FROM songplays
), streaks AS (
    SELECT user_id, count(*)::int AS streak
    FROM (
        SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::int AS origin
        FROM days
    )
    GROUP BY user_id, origin
), played AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, song_id) AS song_plays,
        count(*) OVER (PARTITION BY user_id, artist_id) AS artist_plays
    FROM songplays
)
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
    count(DISTINCT artist_id) AS artists, count(DISTINCT songplay_timestamp::date) AS active_days,
    min(songplay_timestamp) AS first_play, max(songplay_timestamp) AS last_play,
    first(song_id ORDER BY song_plays DESC, song_id) AS top_song_id,
    first(artist_id ORDER BY artist_plays DESC, artist_id) AS top_artist_id,
    (SELECT max(streak) FROM streaks WHERE user_id = played.user_id) AS longest_streak
FROM played
GROUP BY user_id
