"""Consecutive row numbering, and expansion of counts into rows."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from playmart.functions.numeric import sum_where
from playmart.session import materialize, get_shuffle_partitions

_OFFSETS_SCHEMA = pa.schema([("_partition", pa.int32()), ("_shift", pa.int64())])

# ``monotonically_increasing_id`` stores the row index in this many bits, below the partition ID.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    rejected: DataFrame
    next_number: int


def number_rows(
    df: DataFrame,
    number_col: str,
    start: int = 0,
    condition: Column | None = None,
    count_col: str | None = None,
) -> NumberedRows:
    """Number the rows matching ``condition`` consecutively from ``start``, without a shuffle.

    Sorted input is numbered in order. The input is checkpointed first, so a retried task assigns
    the same numbers. Only per-partition counts are collected and broadcast.
    If the counts show no rejected rows, the scan for them is skipped.

    If ``count_col`` gives the number of copies a row represents (at least one), the row reserves
    that many numbers and is assigned the first. Use ``expand_copies`` to get the individual rows.
    """
    is_accepted = lit(True) if condition is None else condition.eqNullSafe(True)
    checkpointed = materialize(df)
    with_partition_id = checkpointed.withColumns(
        {
            "_partition": spark_partition_id(),
            "_size": col(count_col) if count_col else lit(1),
        }
    )
    count_exprs = sum_where(is_accepted, "_size"), F.sum("_size")
    partition_counts = (
        with_partition_id.groupBy("_partition").agg(*count_exprs).collect()
    )

    offsets, next_number = [], start
    for partition_id, accepted_count, _ in sorted(partition_counts):
        offsets.append(
            {
                "_partition": partition_id,
                "_shift": next_number - (partition_id << _ROW_BITS),
            }
        )
        next_number += accepted_count
    offsets_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, _OFFSETS_SCHEMA)
    )

    indexed = (
        checkpointed.filter(is_accepted)
        .withColumn("_copy", _explode_copy_indices(count_col) if count_col else lit(0))
        .withColumn("_partition", spark_partition_id())
        .withColumn("_place", monotonically_increasing_id())
        .filter("_copy = 0")
    )
    numbered = indexed.join(broadcast(offsets_df), "_partition").select(
        (col("_place") + col("_shift")).alias(number_col), *df.columns
    )
    any_rejected = any(
        accepted_count < total_count
        for _, accepted_count, total_count in partition_counts
    )
    return NumberedRows(
        numbered, checkpointed.filter(~is_accepted & lit(any_rejected)), next_number
    )


def _explode_copy_indices(count_col: str) -> Column:
    return explode(sequence(expr("0L"), col(count_col) - 1))


def expand_copies(
    df: DataFrame, count_col: str, number_col: str | None = None
) -> DataFrame:
    """Explode rows into ``count_col`` (>= 1) copies without a shuffle, incrementing ``number_col``."""
    expanded = df.withColumn("_copy", _explode_copy_indices(count_col))
    if number_col:
        expanded = expanded.withColumn(number_col, col(number_col) + col("_copy"))
    return expanded.drop(count_col, "_copy")


def number_in_order(df: DataFrame, number_col: str) -> DataFrame:
    """Number rows from 0, ordered by all columns, regardless of input partitioning.

    The source partition ID breaks ties, so the sort can spread heavily duplicated rows over tasks.
    """
    sorted_df = df.withColumn("_source", spark_partition_id()).orderBy(
        *df.columns, "_source"
    )
    return number_rows(sorted_df.drop("_source"), number_col).rows


def repeat_rows(
    df: DataFrame, times: Column, number_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 1 in ``number_col``.

    Copies are generated in chunks, so a single very large count is spread over many tasks.
    """
    one = lit(1).cast("bigint")
    chunks = df.filter(times > 0).withColumn(
        "_first", explode(sequence(one, times, one * chunk))
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    copy_numbers = sequence("_first", least(col("_first") + (chunk - 1), times))
    return (
        chunks.repartition(num_partitions)
        .withColumn(number_col, explode(copy_numbers))
        .drop("_first")
    )
