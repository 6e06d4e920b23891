-- uses: json_objects
SELECT file_path, line_no, v['artist'] AS artist, v['auth'] AS auth, v['firstname'] AS firstname,
    v['gender'] AS gender, v['iteminsession'] AS iteminsession, v['lastname'] AS lastname,
    v['length'] AS length, v['level'] AS level, v['location'] AS location, v['method'] AS method,
    v['page'] AS page, v['registration'] AS registration, v['sessionid'] AS sessionid,
    v['song'] AS song, v['status'] AS status, v['ts'] AS ts, v['useragent'] AS useragent,
    v['userid'] AS userid
FROM json_objects
WHERE source = 'log_lines'
