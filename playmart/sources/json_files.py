"""Read JSON files recursively, keeping the file metadata needed to report errors by line."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from playmart.operators.joins import null_safe_join
from playmart.sources import json_records
from playmart.sources.json_records import BLANK, Feed


def read_records(
    reader: DataFrameReader | DataStreamReader, folder: str, feed: Feed
) -> DataFrame:
    """Read one text row per record under ``folder``; pass ``spark.read`` or ``spark.readStream``.

    Large files are read in several splits, each identified by its byte offset ``split_start``.
    """
    return reader.text(folder, lineSep=feed.separator, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("body"),
    )


def count_outcomes(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Count the records under ``folder`` by outcome and rejected column, without staging them."""
    validated = json_records.check(read_records(spark.read, folder, feed), feed)
    return (
        validated.filter(col("outcome") != BLANK)
        .groupBy(lit(feed.source).alias("source"), "outcome", "column_name")
        .agg(count("*").alias("records"))
    )


def locate_errors(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid records with their line numbers; ``validated`` must still be in read order.

    The line number is the record's position in its split plus the record counts of earlier splits,
    so no file has to be processed by a single task.
    """
    split_keys = ["file_path", "split_start"]
    indexed = validated.withColumn("line_no", monotonically_increasing_id())
    summary = json_records.summarize_outcomes(indexed, *split_keys)
    split_stats = summary.groupBy(split_keys).agg(
        F.max("last_line_no").alias("last"), F.sum("records").alias("size")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_keys, (cumulative_lines - col("last")).alias("shift")
    )
    numbered = null_safe_join(summary, offsets, split_keys).withColumn(
        "line_no", expr("line_no + shift")
    )
    return json_records.errors(numbered, feed)
