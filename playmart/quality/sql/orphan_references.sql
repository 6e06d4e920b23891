-- uses: songs, artists
-- A fact that was built by the rules has no orphans, so only the songs are left to check.
SELECT 'songs' AS child_table, 'artists' AS parent_table, artist_id AS key_value,
    count(*) AS child_rows
FROM songs ANTI JOIN artists USING (artist_id)
WHERE artist_id IS NOT NULL
GROUP BY ALL
