-- uses: logged_plays
WITH logged AS (
    SELECT artist, song, length, count(*) AS plays,
        trim(regexp_replace(lower(nfc_normalize(artist)), ' +', ' ', 'g'), ' ') AS artist_key,
        trim(regexp_replace(lower(nfc_normalize(song)), ' +', ' ', 'g'), ' ') AS song_key
    FROM logged_plays
    WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
    GROUP BY ALL
), described AS (
    SELECT song_id, artist_id, duration,
        trim(regexp_replace(lower(nfc_normalize(artist_name)), ' +', ' ', 'g'), ' ') AS name_key,
        trim(regexp_replace(lower(nfc_normalize(title)), ' +', ' ', 'g'), ' ') AS title_key
    FROM song_records
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
)
SELECT artist, song, length, plays, song_id, artist_id
FROM logged LEFT JOIN described
    ON artist_key = name_key AND song_key = title_key AND abs(duration - length) <= 1
QUALIFY row_number() OVER (
    PARTITION BY artist, song, length ORDER BY abs(duration - length), song_id, artist_id
) = 1
