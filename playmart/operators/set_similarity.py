"""An exact Jaccard similarity self-join that avoids comparing all pairs.

Uses the prefix, length and positional filters of PPJoin (Xiao, Wang, Lin and Yu, 2008). With items
sorted by ascending frequency, two similar sets must overlap in their prefixes. Frequent items sort
last and so generate no candidates. Extending the prefixes by some slack requires that many more
matches (Wang, Li and Feng, 2012), which leaves few false positives to verify.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from playmart.operators.joins import null_safe_join
from playmart.operators.numbering import number_rows
from playmart.operators.ordered import with_running_totals
from playmart.session import materialize

ITEMS_PER_BLOCK = 100_000


def find_similar_sets(
    set_items: DataFrame,
    set_key: str,
    item_cols: Sequence[str],
    threshold: Fraction,
    min_size: int = 1,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find all pairs ``{set_key}_a < {set_key}_b`` with ``similarity`` of at least ``threshold``.

    ``set_items`` must contain distinct (set key, item) rows. Sets are processed as rows throughout
    and are never collected into arrays.
    """
    ranked = materialize(
        _rank_items_by_rarity(set_items, set_key, item_cols, min_size, items_per_block)
    )
    small = ranked.toDF("small", "token", "small_size", "small_left")
    large = ranked.toDF("large", "token", "large_size", "large_left")

    def meets_threshold(overlap: Column, combined_size: Column) -> Column:
        """Check whether ``overlap`` is sufficient for two sets whose sizes sum to ``combined_size``."""
        return (
            overlap * threshold.denominator
            >= (combined_size - overlap) * threshold.numerator
        )

    def get_prefix_slack(size: Column) -> Column:
        """Return one fifth of the minimum overlap required for a set of ``size`` items."""
        return floor(size * threshold.numerator / (5 * threshold.denominator))

    small_size = col("small_size")
    large_size = col("large_size")
    large_overlap_bound = col("large_left") + get_prefix_slack(large_size)
    small_prefix = small.filter(
        meets_threshold(
            col("small_left") + get_prefix_slack(small_size), 2 * small_size
        )
    )
    large_prefix = large.filter(
        meets_threshold(large_overlap_bound, large_overlap_bound + large_size)
    )
    candidates = (
        small_prefix.join(large_prefix, "token")
        .filter("(small_size, small) < (large_size, large)")
        .withColumns(
            {"combined": small_size + large_size, "slack": get_prefix_slack(small_size)}
        )
        .filter(
            meets_threshold(
                least("small_left", "large_left") + col("slack"), col("combined")
            )
        )
        .groupBy("small", "large", "combined", "slack")
        .count()
        .filter("count > slack")
    )
    overlap = col("shared")
    combined_size = col("combined")
    return (
        candidates.join(small.select("small", "token"), "small")
        .join(large.select("large", "token"), ["large", "token"])
        .groupBy("small", "large", "combined")
        .agg(count("*").alias("shared"))
        .filter(meets_threshold(overlap, combined_size))
        .select(
            least("small", "large").alias(f"{set_key}_a"),
            greatest("small", "large").alias(f"{set_key}_b"),
            "shared",
            (overlap / (combined_size - overlap)).alias("similarity"),
        )
    )


def _rank_items_by_rarity(
    set_items: DataFrame,
    set_key: str,
    item_cols: Sequence[str],
    min_size: int,
    items_per_block: int,
) -> DataFrame:
    """Return the set key, item rank (rarest first), set size and suffix length from each item."""
    set_items = materialize(set_items)
    item_counts = (
        set_items.groupBy(*item_cols).count().orderBy("count", xxhash64(*item_cols))
    )
    tokens = number_rows(item_counts.drop("count"), "token").rows
    sizes = set_items.groupBy(set_key).agg(count("*").alias("size"))
    with_sizes = null_safe_join(
        null_safe_join(set_items, tokens, item_cols),
        sizes.filter(col("size") >= min_size),
        [set_key],
    )
    block = when(col("size") > items_per_block, floor(col("token") / items_per_block))
    with_positions = with_running_totals(
        with_sizes.select(set_key, "token", "size"),
        [set_key],
        block,
        ["token"],
        place=lit(1),
    )
    return with_positions.select(
        set_key, "token", "size", (col("size") - col("place") + 1).alias("left")
    )
