"""Joins against per-key aggregates."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics.

    Prefer this to a plain join when ``right`` was just aggregated by ``keys``. A plain join
    would reuse the aggregate's partitioning, which prevents adaptive query execution (AQE) from
    splitting skewed partitions. Null-safe keys give each side its own shuffle, which AQE can
    split, and a side that turns out to be small is still broadcast.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group into one task."""
    return null_safe_join(df, df.groupBy(*keys).agg(*alias_columns(**aggregates)), keys)


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
