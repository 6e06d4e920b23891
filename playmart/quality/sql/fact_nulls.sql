-- uses: songplays
WITH counts AS (
    SELECT count(*) AS candidate_rows,
        [count(songplay_timestamp), count(user_id), count(song_id), count(artist_id)] AS filled
    FROM fact_candidates
)
SELECT unnest(['songplay_timestamp', 'user_id', 'song_id', 'artist_id']) AS column_name,
    candidate_rows - unnest(filled) AS null_rows, candidate_rows,
    candidate_rows - (SELECT count(*) FROM songplays) AS refused_rows
FROM counts
