"""Skew-aware joins of a fact table to dimensions that grow with it.

A dimension is broadcast only after its size has been measured. Above the threshold, hot keys use a
broadcast join and only the long tail is shuffled. Listening data is so skewed that this avoids
much of the shuffle, and the remaining rows contain no hot keys.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from playmart.functions.nulls import all_not_null
from playmart.operators.joins import null_safe_join
from playmart.session import run_in_parallel, is_scan, planned_bytes, scratch_table

BROADCAST_BYTES_CONF_KEY = "spark.playmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 2**20

# A key is hot if it has at least 1 / MAX_HOT_KEYS of the sampled rows, which caps the hot key count.
MAX_HOT_KEYS = 100_000
SAMPLE_FRACTION = 0.01

_HASH_ENTRY_BYTES = 48
_FIELD_BYTES = 8
_HEAP_DIVISOR = 16


class _JoinSide(NamedTuple):
    """One side of a join, with a join hint chosen by size."""

    rows: DataFrame
    is_broadcast: bool


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. The default is capped at a fraction of the heap."""
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return int(
        spark.conf.get(
            BROADCAST_BYTES_CONF_KEY,
            str(min(DEFAULT_BROADCAST_BYTES, heap_bytes // _HEAP_DIVISOR)),
        )
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            expr("0L"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    else:
        return lit(_FIELD_BYTES)
    return zeroifnull(payload_bytes) + _FIELD_BYTES


def _estimate_memory_bytes(rows: DataFrame) -> Column:
    field_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return coalesce(F.sum(sum(field_sizes, lit(_HASH_ENTRY_BYTES))), lit(0)).alias(
        "bytes"
    )


def fits_broadcast(rows: DataFrame, max_bytes: float = math.inf) -> bool:
    """Return whether the stored ``rows`` are small enough to broadcast.

    Large files are rejected on size alone. Small files may decompress to hundreds of times their
    size, so their estimated in-memory size is checked against ``spark.playmart.broadcastBytes`` or
    ``max_bytes``, whichever is lower.
    """
    threshold = min(_get_broadcast_threshold(rows.sparkSession), max_bytes)
    return (
        planned_bytes(rows) <= threshold
        and rows.agg(_estimate_memory_bytes(rows)).first()[0] <= threshold
    )


def _measure_join_side(rows: DataFrame, max_bytes: float = math.inf) -> _JoinSide:
    """Measure ``rows`` and pick a join hint, materializing derived rows to avoid recomputation."""
    spark = rows.sparkSession
    if is_scan(rows):
        can_broadcast = fits_broadcast(rows, max_bytes)
    else:
        observation = Observation()
        rows = scratch_table(rows.observe(observation, _estimate_memory_bytes(rows)))
        can_broadcast = observation.get["bytes"] <= min(
            _get_broadcast_threshold(spark), max_bytes
        )
    if can_broadcast:
        return _JoinSide(broadcast(rows), True)
    would_auto_broadcast = (
        planned_bytes(rows) <= spark._jconf.autoBroadcastJoinThreshold()
    )
    return _JoinSide(rows.hint("merge") if would_auto_broadcast else rows, False)


def broadcast_if_small(rows: DataFrame, max_bytes: float = math.inf) -> DataFrame:
    """Add a broadcast hint if ``rows`` fit the threshold; otherwise fall back to a shuffle join."""
    return _measure_join_side(rows, max_bytes).rows


def join_dimensions(
    rows: DataFrame,
    *dimensions: DataFrame,
    sampled_share: float = SAMPLE_FRACTION,
    broadcast_bytes: float = math.inf,
) -> DataFrame:
    """Inner-join ``rows`` to each dimension on their common columns.

    If a dimension is large, ``rows`` are read several times, so they should come from a plain
    scan. Sampling only selects the join strategy for a key and does not affect the result. A batch
    that is smaller than its dimensions is left to the planner, which may broadcast the batch.

    ``broadcast_bytes`` lowers the session's dimension broadcast threshold for this join only.
    """
    measure_tasks = (
        partial(_measure_join_side, dim, broadcast_bytes) for dim in dimensions
    )
    sides = run_in_parallel(rows.sparkSession, *measure_tasks)
    joined = _join_sequentially(
        rows, [side.rows for side in sides if side.is_broadcast]
    )
    large_dims = [side.rows for side in sides if not side.is_broadcast]
    if not large_dims or planned_bytes(rows) < sum(map(planned_bytes, large_dims)):
        return _join_sequentially(joined, large_dims)

    sampled = joined.select(_get_join_keys(rows, *large_dims)).sample(
        sampled_share, seed=0
    )
    key_counts = scratch_table(sampled.groupBy(sampled.columns).count())
    for dimension in large_dims:
        hot_keys = _find_hot_keys(key_counts, _get_join_keys(rows, dimension))
        joined = _join_with_skew_handling(joined, dimension, hot_keys, broadcast_bytes)
    return joined


def _get_join_keys(rows: DataFrame, *others: DataFrame) -> list[str]:
    return [
        name for name in rows.columns if any(name in other.columns for other in others)
    ]


def _find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    total = key_counts.agg(F.sum("count")).scalar()
    key_totals = key_counts.groupBy(*keys).agg(F.sum("count").alias("sampled"))
    return scratch_table(
        key_totals.filter(col("sampled") * MAX_HOT_KEYS >= total).drop("sampled")
    )


def _join_with_skew_handling(
    rows: DataFrame, dimension: DataFrame, hot_keys: DataFrame, max_bytes: float
) -> DataFrame:
    keys = hot_keys.columns
    hot_joined = rows.join(
        broadcast_if_small(hot_keys.join(dimension, keys), max_bytes), keys
    )
    long_tail = rows.join(broadcast_if_small(hot_keys, max_bytes), keys, "left_anti")
    return long_tail.join(dimension, keys).unionByName(hot_joined)


def summarize_unmatched(
    rows: DataFrame, lookup: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarize rows with no match in ``lookup``, joining on all its columns; nulls never match.

    ``summarize`` must group by at least those columns. If ``lookup`` is too large for a broadcast
    anti-join, all rows are aggregated first, which reduces a hot key to a few rows before the join.
    """
    keys = lookup.columns
    lookup, is_broadcast = _measure_join_side(
        lookup.filter(all_not_null(*keys)).distinct()
    )
    if is_broadcast:
        return summarize(rows.join(lookup, keys, "left_anti"))
    return null_safe_join(summarize(rows), lookup, keys, "left_anti")


def _join_sequentially(rows: DataFrame, dimensions: Sequence[DataFrame]) -> DataFrame:
    for dimension in dimensions:
        rows = rows.join(dimension, _get_join_keys(dimension, rows))
    return rows
