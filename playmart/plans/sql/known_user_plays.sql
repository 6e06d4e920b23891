-- uses: logged_plays
SELECT * FROM logged_plays WHERE userid IS NOT NULL
