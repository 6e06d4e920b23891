-- uses: json_objects
SELECT file_path, line_no, v['artist_id'] AS artist_id,
    try_cast(v['artist_latitude'] AS double) AS artist_latitude,
    v['artist_location'] AS artist_location,
    try_cast(v['artist_longitude'] AS double) AS artist_longitude,
    left(v['artist_name'], 1000) AS artist_name,
    try_cast(v['duration'] AS double) AS duration,
    try_cast(v['num_songs'] AS smallint) AS num_songs,
    v['song_id'] AS song_id,
    left(v['title'], 1000) AS title,
    try_cast(v['year'] AS smallint) AS year
FROM json_objects
WHERE source = 'song_files' AND first_refused IS NULL
