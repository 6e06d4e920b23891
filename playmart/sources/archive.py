"""Access to the archive: Parquet tables of past deliveries, as typed rows or raw JSON."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, lit, replace, substring
from pyspark.sql.types import StructType

from playmart.session import ensure_parallelism, new_scratch_folder
from playmart.sources import path_mapping
from playmart.sources.json_records import (
    RECORD_SEPARATOR,
    SONG_FEED,
    Feed,
    check,
    event_feed,
)
from playmart.warehouse.tables import (
    BIGINT,
    DATE,
    STAGING_EVENTS,
    STAGING_SONGS,
    STRING,
    schema,
)

LOG_EVENTS_SCHEMA = STAGING_EVENTS.with_columns(delivery_date=DATE).schema
SONG_RECORDS_SCHEMA = STAGING_SONGS.with_columns(delivery_date=DATE).schema
LOG_LINES_SCHEMA = schema(
    file_path=STRING, line_no=BIGINT, delivery_date=DATE, body=STRING
)
SONG_FILES_SCHEMA = schema(file_path=STRING, delivery_date=DATE, body=STRING)
LOG_PATHS_SCHEMA = schema(column_no=BIGINT, json_path=STRING)

# Maps each record separator to a character that a JSON parser treats as equivalent.
_SEPARATOR_REPLACEMENTS = {"\n": "\t", RECORD_SEPARATOR: "\x1a"}


@dataclass(frozen=True)
class Archive:
    """Reads the tables ``<folder>/<name>.parquet`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def log_events(self) -> DataFrame:
        return self._read("log_events", LOG_EVENTS_SCHEMA)

    @property
    def song_records(self) -> DataFrame:
        return self._read("song_records", SONG_RECORDS_SCHEMA)

    @property
    def log_lines(self) -> DataFrame:
        return self._read("log_lines", LOG_LINES_SCHEMA)

    @property
    def song_files(self) -> DataFrame:
        return self._read("song_files", SONG_FILES_SCHEMA).withColumn(
            "line_no", lit(1).cast("bigint")
        )

    def event_feed(self) -> Feed:
        """Return the activity log feed, using the path mapping in the ``log_paths`` table."""
        return event_feed(
            path_mapping.from_rows(self._read("log_paths", LOG_PATHS_SCHEMA))
        )

    def feeds(self) -> tuple[Feed, Feed]:
        return self.event_feed(), SONG_FEED

    def raw_records(self, feed: Feed) -> DataFrame:
        return self.song_files if feed.source == SONG_FEED.source else self.log_lines

    def checked(self, feed: Feed) -> DataFrame:
        """Return the feed's archived records, parsed and validated."""
        return check(ensure_parallelism(self.raw_records(feed)), feed)

    def restore(self, feed: Feed) -> str:
        """Write the feed's archived JSON back as files, and return the new folder."""
        folder = new_scratch_folder(self.spark, feed.source)
        write_json_files(self.raw_records(feed), feed, folder)
        return folder

    def unpack(self, feed: Feed) -> str:
        """Like ``restore``, but for full loads: skip date partitioning and its shuffle."""
        folder = new_scratch_folder(self.spark, feed.source)
        bodies = ensure_parallelism(self.raw_records(feed).select(_sanitize_body(feed)))
        bodies.write.text(folder, compression="gzip", lineSep=feed.separator)
        return folder


def _sanitize_body(feed: Feed) -> Column:
    return replace(
        "body", lit(feed.separator), lit(_SEPARATOR_REPLACEMENTS[feed.separator])
    ).alias("body")


def write_json_files(records: DataFrame, feed: Feed, folder: str) -> None:
    """Append archived records as gzipped JSON files, partitioned by delivery month and day.

    Many records share a file, so the file count scales with data volume rather than row count.
    """
    text_df = records.select(
        substring(col("delivery_date").cast("string"), 1, 7).alias("month"),
        dayofmonth("delivery_date").alias("day"),
        _sanitize_body(feed),
    )
    writer = text_df.hint("rebalance", "month", "day").write.partitionBy("month", "day")
    writer.mode("append").text(folder, compression="gzip", lineSep=feed.separator)


def split_deliveries(df: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows delivered before ``cutoff_date`` and rows delivered on or after it."""
    is_before_cutoff = col("delivery_date") < lit(cutoff_date).cast("date")
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
