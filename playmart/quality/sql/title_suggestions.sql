-- uses: logged_plays
-- DuckDB counts edits in bytes, so each code point of a pair is first replaced by a single byte.
WITH unlisted AS (
    SELECT artist, song, count(*) AS plays
    FROM logged_plays ANTI JOIN song_records ON artist_name = artist AND title = song
    GROUP BY ALL
), pairs AS (
    SELECT artist, song, song_id, title, plays,
        regexp_extract_all(song, '(?s).') AS logged, regexp_extract_all(title, '(?s).') AS listed,
        list_distinct(logged || listed) AS alphabet
    FROM unlisted JOIN song_records ON artist_name = artist
    WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
), measured AS (
    SELECT artist, song, song_id, title, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN logged], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN listed], '')
    )::int AS distance, plays
    FROM pairs
)
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id, title) = 1
