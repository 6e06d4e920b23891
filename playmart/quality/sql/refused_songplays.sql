-- uses: fact_candidates
SELECT * FROM fact_candidates WHERE songplay_timestamp IS NULL OR song_id IS NULL
