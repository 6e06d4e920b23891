"""Test helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.sources import archive
from playmart.sql_forms import build_sql_query

ARCHIVE_SCHEMAS = {
    "log_events": archive.LOG_EVENTS_SCHEMA,
    "song_records": archive.SONG_RECORDS_SCHEMA,
    "log_lines": archive.LOG_LINES_SCHEMA,
    "song_files": archive.SONG_FILES_SCHEMA,
    "log_paths": archive.LOG_PATHS_SCHEMA,
}

# JSON keys of a log line, in staging column order.
LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()
LOG_PATHS = [f"$['{key}']" for key in LOG_KEYS]

parse_timestamp = datetime.fromisoformat
day = date.fromisoformat


def make_play(**overrides) -> dict:
    """Build a play event that matches the default song returned by ``record``."""
    return {
        "page": "NextSong",
        "userid": 1,
        "sessionid": 1,
        "level": "free",
        "artist": "Ann",
        "song": "Alpha",
        "length": 200.5,
        "ts": parse_timestamp("2018-11-22 12:00"),
        "delivery_date": day("2018-11-22"),
        **overrides,
    }


def record(**overrides) -> dict:
    return {
        "song_id": "S1",
        "title": "Alpha",
        "artist_id": "A1",
        "artist_name": "Ann",
        "year": 2001,
        "duration": 200.5,
        "delivery_date": day("2018-11-01"),
        **overrides,
    }


def _to_arrow(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def events(spark, *rows):
    return spark.createDataFrame(
        _to_arrow(rows, archive.LOG_EVENTS_SCHEMA), archive.LOG_EVENTS_SCHEMA
    )


def song_records(spark, *rows):
    return spark.createDataFrame(
        _to_arrow(rows, archive.SONG_RECORDS_SCHEMA), archive.SONG_RECORDS_SCHEMA
    )


def make_df(spark, ddl: str, rows):
    schema = StructType.fromDDL(ddl)
    row_dicts = (dict(zip(schema.names, row)) for row in rows)
    return spark.createDataFrame(_to_arrow(row_dicts, schema), schema)


def write_archive(archive_dir: Path, **tables) -> str:
    paths = [{"column_no": n, "json_path": path} for n, path in enumerate(LOG_PATHS, 1)]
    tables = {"log_paths": paths, **tables}
    for name, schema in ARCHIVE_SCHEMAS.items():
        pq.write_table(
            _to_arrow(tables.get(name, ()), schema), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)


def write_file(path: Path, *lines) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    path.write_text("\n".join(serialized_lines), encoding="utf-8")


def to_multiset(df, *columns) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def holds(df, *expected_rows) -> bool:
    assert to_multiset(df) == Counter(expected_rows)
    return True


def connect_duckdb(archive_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ARCHIVE_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS FROM '{archive_dir}/{name}.parquet'"
        )
    return connection


def expected(archive_dir: str, query_name: str) -> pa.Table:
    return connect_duckdb(archive_dir).sql(build_sql_query(query_name)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_sort_key(value) -> str:
        return f"{value:.6e}" if isinstance(value, float) else repr(value)

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [to_sort_key(value) for value in row])


def assert_same_table(actual, expected_table: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in float sums."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for left, right in zip(_sorted_rows(actual_table), _sorted_rows(expected_table)):
        for a, b in zip(left, right):
            both_doubles = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, rel_tol=1e-11) if both_doubles else a == b, (
                left,
                right,
            )


class Crash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def crash_on(monkeypatch, target, method: str, when=lambda *args, **kwargs: True):
    """Patch ``target.method`` to raise ``Crash`` instead of running if its args satisfy ``when``."""
    original = getattr(target, method)

    def maybe_crash(*args, **kwargs):
        if when(*args, **kwargs):
            raise Crash(method)
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(target, method, maybe_crash)
        yield
