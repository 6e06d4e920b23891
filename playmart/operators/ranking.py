"""Top-ranked rows per group.

Spark applies rank filters in each map task, before the shuffle, so only the top rows of each
partition are shuffled, even for a large group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, rank, row_number


def keep_max_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the distinct rows with the highest ``order_by`` values per key, including ties.

    The ``order_by`` columns are compared in order, with nulls lowest. Rows that differ only in the
    last of these columns are aggregated first, which also deduplicates them before the shuffle.
    """
    group_cols = [name for name in df.columns if name != order_by[-1]]
    candidates = df.groupBy(group_cols).agg(F.max(order_by[-1]).alias(order_by[-1]))
    window = Window.partitionBy(key).orderBy(*map(desc_nulls_last, order_by))
    ranked = candidates.withColumn("_rank", rank().over(window))
    return ranked.filter(col("_rank") == 1).select(df.columns)


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1 in ``position``."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
