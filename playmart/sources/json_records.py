"""Type conversion and validation of JSON records, one record per text row."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    get_json_object,
    lit,
    struct,
    substring,
    transform,
    when,
)

from playmart.functions import json_values
from playmart.operators.joins import alias_columns
from playmart.session import materialize
from playmart.sources.path_mapping import PathMapping, by_column_name, split_path
from playmart.warehouse.tables import (
    LOAD_ERRORS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STRING,
    Table,
)

GOOD = "good"
BLANK = "blank"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

# The separator of JSON text sequences (RFC 7464). It cannot occur inside valid JSON.
RECORD_SEPARATOR = "\x1e"


@dataclass(frozen=True)
class Feed:
    """A JSON source and the mapping from its records to a staging table.

    Attributes:
        source: The feed's name in error reports.
        separator: The record delimiter within a file.
        text_limits: Maximum length in characters per column; longer values are truncated.
    """

    source: str
    table: Table
    paths: PathMapping
    separator: str
    text_limits: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self):
        if len(self.paths) != len(self.table.columns):
            raise ValueError(
                f"{self.table.name} needs {len(self.table.columns)} paths, not {len(self.paths)}"
            )
        for path in filter(None, self.paths):
            split_path(path)

    @property
    def keys(self) -> list[str]:
        """The distinct top-level JSON keys referenced by the paths."""
        return list(dict.fromkeys(split_path(path)[0] for path in self.paths if path))


def event_feed(paths: PathMapping) -> Feed:
    """Build the activity log feed: one JSON object per line, mapped to columns by ``paths``."""
    return Feed("log_lines", STAGING_EVENTS, paths, separator="\n")


# Song metadata: each file holds either one (possibly multiline) object or a JSON text sequence.
SONG_FEED = Feed(
    "song_files",
    STAGING_SONGS,
    by_column_name(STAGING_SONGS),
    separator=RECORD_SEPARATOR,
    text_limits={"artist_name": 1000, "title": 1000},
)


def _prevent_pushdown(expression: Column) -> Column:
    """Block predicate pushdown through ``expression``, so filters do not reparse the record.

    Spark pushes a filter down by inlining the expressions it references, but not past a generator.
    """
    return explode(array(expression))


def extract_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Extract each column's parsed value from ``body`` and add an ``is_object`` flag."""
    keys, parsed = feed.keys, col("_parsed")
    values = json_values.extract_values(parsed, keys)

    def extract_path(path: str | None) -> Column:
        if not path:
            return lit(None).cast("string")
        key, subpath = split_path(path)
        return get_json_object(values[key], f"${subpath}") if subpath else values[key]

    return records.withColumn(
        "_parsed", json_values.parse_object(col("body"), keys)
    ).select(
        *records.columns,
        json_values.is_single_object(parsed).alias("is_object"),
        *(
            extract_path(path).alias(name)
            for name, path in zip(feed.table.columns, feed.paths)
        ),
    )


def parse_objects(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that are a single JSON object, with each column's value as a string."""
    extracted = extract_fields(records, feed).withColumn(
        "is_object", _prevent_pushdown(col("is_object"))
    )
    text_cols = {name: json_values.raw_text(col(name)) for name in feed.table.columns}
    return extracted.filter("is_object").drop("is_object").withColumns(text_cols)


def check(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse each record into typed columns and validate it.

    Adds the feed's columns, ``outcome`` and, for a bad value, the first rejected ``column_name``.
    """
    numeric_fields = [
        column for column in feed.table.schema if column.dataType != STRING
    ]
    conversions = {
        f"_typed_{column.name}": json_values.parse_number_as(
            col(column.name), column.dataType
        )
        for column in numeric_fields
    }
    typed_cols = {
        column.name: col(name) for column, name in zip(numeric_fields, conversions)
    }

    def make_result(outcome: str, column_name: str | None = None) -> Column:
        return struct(
            alias_columns(
                outcome=lit(outcome), column_name=lit(column_name).cast(STRING)
            )
        )

    is_blank = json_values.is_blank(col("body"))
    result = when(
        ~col("is_object"),
        when(is_blank, make_result(BLANK)).otherwise(make_result(MALFORMED)),
    )
    for name, value in typed_cols.items():
        result = result.when(
            value.isNull() & (col(name) != ""), make_result(BAD_VALUE, name)
        )
    validated = (
        extract_fields(records, feed)
        .withColumns({name: json_values.raw_text(col(name)) for name in typed_cols})
        .withColumns(conversions)
        .withColumn("_verdict", _prevent_pushdown(result.otherwise(make_result(GOOD))))
        .withColumns(typed_cols)
    )
    return _normalize_text_columns(validated, feed).select(
        *records.columns, *feed.table.columns, "_verdict.*"
    )


def _normalize_text_columns(extracted: DataFrame, feed: Feed) -> DataFrame:
    """Format whole numbers in string columns as plain digits, and truncate overlong values.

    The columns are converted as one array. An expression per column would make the generated code
    too long for the JVM to compile.
    """
    names = [column.name for column in feed.table.schema if column.dataType == STRING]
    normalized = transform(array(names), json_values.plain_text)
    text_cols = {name: get("_texts", index) for index, name in enumerate(names)}
    for name, limit in feed.text_limits.items():
        text_cols[name] = substring(text_cols[name], 1, limit)
    return extracted.withColumn("_texts", normalized).withColumns(text_cols)


def is_valid() -> Column:
    return col("outcome") == GOOD


def is_bad() -> Column:
    return col("outcome").isin(MALFORMED, BAD_VALUE)


def good_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid records, projected to the staging table's columns."""
    return validated.filter(is_valid()).select(feed.table.columns)


def summarize_outcomes(validated: DataFrame, *keys: str) -> DataFrame:
    """Count ``records`` by ``keys`` and outcome, keeping each invalid record and its line number.

    The result provides both counts and errors without a second parse, and is small unless many
    records are invalid.
    """
    error_cols = {name: when(is_bad(), col(name)) for name in ("line_no", "body")}
    summary = validated.groupBy(
        *keys, "outcome", "column_name", *alias_columns(**error_cols)
    ).agg(count("*").alias("records"), F.max("line_no").alias("last_line_no"))
    return materialize(summary)


def errors(validated: DataFrame, feed: Feed) -> DataFrame:
    """Build error table rows from validated or summarized records with a file and line number."""
    return (
        validated.filter(is_bad())
        .withColumns({"source": lit(feed.source), "reason": col("outcome")})
        .select(LOAD_ERRORS.columns)
    )
