-- uses: fact_candidates
-- The fact without its generated key.
SELECT * FROM fact_candidates WHERE songplay_timestamp IS NOT NULL AND song_id IS NOT NULL
