"""Generate a small synthetic archive with many nulls, ties, duplicates and boundary values."""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import LOG_KEYS, parse_timestamp, day, write_archive

NAMES = [
    "Ann",
    "ann ",
    "Bo",
    "Zoë",
    "Zoë",
    "Cid  Dee",
    "cid dee",
    "😀",
    "～",
    "",
    "Eli",
]
TITLES = [
    "Intro",
    "intro",
    "Intros",
    "Café",
    "Café",
    "",
    "a",
    "😀😀",
    "Long Way",
    "Lng Wy",
]
DURATIONS = [100.0, 100.5, 101.0, 29.5, 3600.0, 0.25]
USER_AGENTS = [
    "A/1.0 (S 1; phone) E/2",
    '"A/1.0 (S 1; phone)"',
    "/",
    "a) b; c",
    "x; )",
    "",
    "B/ \n; y)",
]
PAGES = ["NextSong"] * 14 + ["Home", "Upgrade", "Upgrade", "ConfirmUpgrade", "nextsong"]

# Includes a clock reset, a daylight-saving gap, and day, week, month and year boundaries.
TIMESTAMPS = [
    "1969-12-31 23:59:45",
    "2018-11-04 00:00:00",
    "2018-11-21 23:59:59.999",
    "2018-11-22 23:30:00",
    "2018-11-30 23:59:30",
    "2018-12-02 23:45:00",
    "2018-12-16 05:59:30",
    "2018-12-30 23:30:00",
    "2018-12-31 23:59:30",
    "2019-01-06 11:59:59",
    "2019-01-20 23:59:30",
]
OFFSET_SECONDS = [0, 0, 0.001, 29.999, 30, 60, 1800, 1800.001, 3600, 86400]
DELIVERY_DATES = ["2018-11-01"] * 6 + [
    "2018-11-23",
    "2018-12-07",
    "2019-01-01",
    "2019-01-07",
]

# Deliberately malformed JSON records, and values that a numeric column must reject or may accept.
MALFORMED_RECORDS = [
    "",
    "  ",
    "503",
    "[]",
    "null",
    "timed out",
    '{"ts": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
]
NUMERIC_EDGE_CASES = [
    "",
    "7",
    "n/a",
    1.5,
    "1.5",
    40000,
    -32768,
    2**63,
    True,
    [1],
    "3:20",
    "NaN",
]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {
        name: None if name != "delivery_date" and rng.random() < 0.04 else value
        for name, value in row.items()
    }


def _make_song(rng: random.Random) -> dict:
    artist_index = rng.randrange(14)
    return {
        "artist_id": f"A{artist_index}",
        "artist_latitude": rng.choice([None, -0.5, 90.0, 90.5, 12.25]),
        "artist_location": rng.choice(["Oslo", "Lyon", ""]),
        "artist_longitude": rng.choice([None, -180.0, 0.5, 181.0]),
        "artist_name": NAMES[(artist_index + (rng.random() < 0.15)) % len(NAMES)],
        "duration": rng.choice(DURATIONS),
        "num_songs": 1,
        "song_id": f"S{rng.randrange(45)}",
        "title": rng.choice(TITLES),
        "year": rng.choice([0, -3, 1999, 2000, 2000]),
        "delivery_date": day(rng.choice(DELIVERY_DATES)),
    }


def _make_event(rng: random.Random, song: dict) -> dict:
    ts_index = rng.randrange(len(TIMESTAMPS))
    ts = parse_timestamp(TIMESTAMPS[ts_index]) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS)
    )
    delivery_delay = timedelta(days=rng.choice([-1, 0, 0, 0, 3, 4, 40]))
    return {
        "artist": song["artist_name"] if rng.random() < 0.9 else rng.choice(NAMES),
        "auth": "member",
        "firstname": rng.choice(["Eve", "Eve", "Gus"]),
        "gender": rng.choice("FFM"),
        "iteminsession": rng.choice([-32768, 0, 1, 2, 3, 5, 9, 32767]),
        "lastname": "Ng",
        "length": song["duration"]
        + rng.choice([0] * 12 + [0.25, -1, 1.5, -3600, 82800, 90000]),
        "level": rng.choice(["free", "free", "paid", "paid", "Paid"]),
        "location": rng.choice(["Oslo, NO", "oslo, NO", "Lyon, FR", ""]),
        "method": "PUT",
        "page": rng.choice(PAGES),
        "registration": rng.choice(["1500000000000", "unknown"]),
        "sessionid": ts_index // 2 if rng.random() < 0.9 else 2**40,
        "song": song["title"] if rng.random() < 0.85 else rng.choice(TITLES),
        "status": rng.choice([200, 399, 400]),
        "ts": ts,
        "useragent": rng.choice(USER_AGENTS),
        "userid": rng.choice([-1, 0, 2, 2, 2, 10, 11, 2**40, 20 + ts_index]),
        "delivery_date": max(ts.date(), day("2018-11-01")) + delivery_delay,
    }


def _to_json(rng: random.Random, values: dict, numeric_fields: list[str]) -> str:
    corruption_draw = rng.random()
    if corruption_draw < 0.04:
        return rng.choice(MALFORMED_RECORDS)
    if corruption_draw < 0.2:
        values[rng.choice(numeric_fields)] = rng.choice(NUMERIC_EDGE_CASES)
    if corruption_draw > 0.9:
        key = rng.choice(list(values))
        values[key.upper()] = values.pop(key)
    return json.dumps(values, ensure_ascii=rng.random() < 0.5, separators=(",", ":"))


def _make_log_line(rng: random.Random, line_no: int, event: dict) -> dict:
    values = {key: event[key.lower()] for key in LOG_KEYS}
    values["ts"] = event["ts"] and (
        event["ts"] - parse_timestamp("1970-01-01")
    ) // timedelta(milliseconds=1)
    return {
        "file_path": f"logs/{event['delivery_date']}/part-{line_no % 2}.json",
        "line_no": line_no,
        "delivery_date": event["delivery_date"],
        "body": _to_json(
            rng, values, ["itemInSession", "length", "status", "ts", "userId"]
        ),
    }


def _make_song_file(rng: random.Random, file_no: int, song: dict) -> dict:
    values = {name: value for name, value in song.items() if name != "delivery_date"}
    if file_no % 20 == 0:
        values["title"] = "😀" * 1001
    body = _to_json(rng, values, ["artist_latitude", "duration", "year"])
    return {
        "file_path": f"catalog/{file_no % 3}/{file_no}.json",
        "delivery_date": song["delivery_date"],
        "body": body.replace(',"', ',\r\n "') if file_no % 4 == 0 else body,
    }


def write_edge_case_archive(archive_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    catalog = [_make_song(rng) for _ in range(70)]
    events = [
        _inject_nulls(rng, _make_event(rng, rng.choice(catalog))) for _ in range(700)
    ]
    catalog = [_inject_nulls(rng, song) for song in catalog]
    redelivery = {"delivery_date": day("2019-01-25")}
    events += events[:40] + [event | redelivery for event in events[30:60]]
    similar_user = {"userid": 3}
    events += [event | similar_user for event in events[100:] if event["userid"] == 10]
    catalog.append(_make_song(rng) | {"artist_id": "A without a year", "year": None})
    catalog += catalog[:5] + [song | redelivery for song in catalog[3:10]]
    return write_archive(
        archive_dir,
        log_events=events,
        song_records=catalog,
        log_lines=[
            _make_log_line(rng, line_no, event)
            for line_no, event in enumerate(events[:400], 1)
        ],
        song_files=[
            _make_song_file(rng, file_no, song) for file_no, song in enumerate(catalog)
        ],
    )
