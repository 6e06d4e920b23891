-- uses: typed_song_files
SELECT * EXCLUDE (file_path, line_no) FROM typed_song_files
