"""Mappings from JSON paths to table columns.

A mapping lists one JSON path per column, in column order. ``None`` leaves its column null.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.warehouse.notes import read_note
from playmart.warehouse.tables import STAGING_EVENTS, Table

PathMapping = Sequence[str | None]

_PATH = re.compile(
    r"""\$(?:\['(.*?)'\]|\["(.*?)"\]|\.([^.\[]+))((?:[.\[].*)?)""", re.DOTALL
)


def by_column_name(table: Table) -> PathMapping:
    """Map each column to the top-level key with the same name (case-sensitive)."""
    return [f"$['{name}']" for name in table.columns]


def from_file(spark: SparkSession, path: str) -> PathMapping:
    """Read a file of the form ``{"jsonpaths": ["$['artist']", "$.auth", ...]}``."""
    return read_note(spark, path)["jsonpaths"]


def from_rows(paths_df: DataFrame, table: Table = STAGING_EVENTS) -> PathMapping:
    """Build a mapping from rows of ``column_no`` (1-based) and ``json_path``."""
    n_columns = len(table.columns)
    in_range_df = paths_df.filter(col("column_no").between(1, n_columns))
    path_by_column = dict(in_range_df.select("column_no", "json_path").collect())
    return [path_by_column.get(column_no) for column_no in range(1, n_columns + 1)]


def split_path(path: str) -> tuple[str, str]:
    """Split a JSON path into its top-level key and the remaining subpath, if any."""
    match = _PATH.fullmatch(path)
    if match is None:
        raise ValueError(f"not a JSON path: {path!r}")
    *key_groups, subpath = match.groups()
    return next(key for key in key_groups if key is not None), subpath
