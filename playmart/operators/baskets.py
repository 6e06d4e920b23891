"""Item co-occurrence in baskets: nearest neighbors and frequent itemsets.

Both operators take distinct rows of a basket key and an ``item``, and both are exact. Item pairs
are enumerated only within baskets of bounded size. Wider baskets are encoded as bitmasks, one bit
per basket, and are checked only for candidate itemsets that survive pruning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from playmart.operators.dimensions import broadcast_if_small
from playmart.operators.joins import null_safe_join, alias_columns, union_all
from playmart.operators.numbering import number_rows
from playmart.operators.ranking import top_k
from playmart.session import materialize, scratch_table, get_shuffle_partitions

WIDE_BASKET_THRESHOLD = 256

# Wide baskets are searched for neighbors at each of these similarity thresholds in turn.
SIMILARITY_THRESHOLDS = (0.2, 0.1, 0.05, 0.0)

_BANDS_PER_DOUBLING = 4
_ROUNDING_TOLERANCE = 1e-9


def _explode_next_item(baskets: DataFrame, item_col: str) -> DataFrame:
    """Explode the sorted array ``rest`` into ``item_col``, leaving the later items in ``rest``."""
    exploded = baskets.select("*", posexplode("rest").alias("_place", item_col))
    remaining = F.slice("rest", col("_place") + 2, size("rest"))
    return exploded.withColumn("rest", remaining).drop("_place")


def _collect_item_lists(
    basket_items: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    item_lists = basket_items.groupBy(*basket_keys).agg(
        sort_array(collect_list("item")).alias("rest")
    )
    return item_lists.filter(size("rest") > 1)


def _count_pairs(item_lists: DataFrame, first_col: str, second_col: str) -> DataFrame:
    pairs = _explode_next_item(_explode_next_item(item_lists, first_col), second_col)
    return pairs.groupBy(first_col, second_col).agg(count("*").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Add a ``(b, a, count)`` row for each ``(a, b, count)`` row."""
    left_col, right_col, count_col = pairs.columns
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    return pairs.select(inline(array(struct(left_col, right_col), swapped)), count_col)


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy input that Spark would otherwise coalesce."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def _split_wide_baskets(
    basket_items: DataFrame, basket_keys: Sequence[str], wide: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split off baskets with more than ``wide`` items.

    Returns the rows of the narrow baskets, per-item bitmasks of the wide baskets (``bits`` for
    each ``word`` of 64 baskets), and the number of wide baskets.
    """
    sizes = basket_items.groupBy(*basket_keys).agg(count("*").alias("width"))
    wide_baskets, _, wide_count = number_rows(
        sizes.filter(col("width") > wide), "place"
    )
    if not wide_count:
        return basket_items, None, 0
    masks = (
        null_safe_join(basket_items, wide_baskets, basket_keys)
        .groupBy("item", expr("place div 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
    )
    return (
        null_safe_join(basket_items, wide_baskets, basket_keys, "left_anti"),
        scratch_table(masks),
        wide_count,
    )


def find_nearest_neighbors(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    k: int,
    min_shared: int,
    wide: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each item's top ``k`` neighbors by basket Jaccard ``similarity``, then by name.

    Pairs in baskets of at most ``wide`` items are scored first. An item's ``k``-th score is then a
    lower bound for candidates that share only wide baskets with it. The most similar candidates
    are searched first, which tightens the bounds and prunes most of the remaining search.
    """
    basket_items = materialize(basket_items)
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    item_counts = scratch_table(item_counts.filter(col("baskets") >= min_shared))
    narrow_items, masks, wide_count = _split_wide_baskets(
        basket_items, basket_keys, wide
    )
    pairs = _count_pairs(
        _collect_item_lists(narrow_items, basket_keys), "item", "partner"
    )

    def rank_neighbors(pair_counts: DataFrame) -> DataFrame:
        with_sizes = null_safe_join(
            pair_counts.filter(col("shared") >= min_shared), item_counts, ["item"]
        )
        with_sizes = null_safe_join(
            with_sizes, item_counts.toDF("partner", "partner_baskets"), ["partner"]
        )
        similarity = expr("shared / (baskets + partner_baskets - shared) AS similarity")
        scored = with_sizes.select(*pair_counts.columns, similarity)
        return top_k(scored, ["item"], [desc("similarity"), "partner"], k)

    if not wide_count:
        return rank_neighbors(_symmetrize_pairs(pairs))
    pair_cols = ["item", "partner"]
    profiles = _build_item_profiles(item_counts, masks)
    masks = broadcast_if_small(masks)
    # Items with identical masks differ only in basket count, so only the rarest can rank on wide baskets alone.
    rarest_items = top_k(profiles, ["class"], ["baskets", "item"], k + 1)
    candidates = broadcast_if_small(
        _prepare_candidates(rarest_items.join(masks, "item"))
    )
    ranked = scratch_table(
        rank_neighbors(
            _symmetrize_pairs(_add_wide_basket_counts(pairs, pair_cols, masks))
        )
    )
    prev_threshold = math.inf
    for threshold in SIMILARITY_THRESHOLDS:
        kth_scores = ranked.filter(col("position") == k).select("item", "similarity")
        query_items = (
            profiles.join(kth_scores, "item", "left")
            .withColumn("bar", greatest("similarity", lit(threshold)))
            .filter(col("bar") < prev_threshold)
        )
        wide_pairs = scratch_table(
            _find_wide_basket_candidates(
                query_items.join(masks, "item"), candidates, min_shared
            )
        )
        all_pairs = ranked.select(*pair_cols, "shared").unionByName(
            _add_wide_basket_counts(wide_pairs, pair_cols, masks)
        )
        ranked = scratch_table(
            rank_neighbors(
                all_pairs.groupBy(pair_cols).agg(F.max("shared").alias("shared"))
            )
        )
        prev_threshold = threshold
    return ranked


def _build_item_profiles(item_counts: DataFrame, masks: DataFrame) -> DataFrame:
    """Return each item's ``baskets`` and ``wide`` counts, and a 128-bit mask hash as ``class``."""
    hashes = (bit_xor(xxhash64(lit(seed), "word", "bits")) for seed in (0, 1))
    aggregates = F.sum(bit_count("bits")).alias("wide"), array(*hashes).alias("class")
    return scratch_table(
        masks.groupBy("item").agg(*aggregates).join(item_counts, "item")
    )


def _size_band(basket_count: Column) -> Column:
    return floor(log2(basket_count) * _BANDS_PER_DOUBLING)


def _prepare_candidates(items: DataFrame) -> DataFrame:
    partner_cols = (
        col(name).alias(f"partner_{name}") for name in ("baskets", "wide", "bits")
    )
    band = _size_band(col("baskets"))
    return items.select(
        "word", *alias_columns(partner=col("item"), band=band), *partner_cols
    )


def _find_wide_basket_candidates(
    query_items: DataFrame, candidates: DataFrame, min_shared: int
) -> DataFrame:
    """Find pairs that may reach the query item's similarity threshold on wide baskets alone.

    The threshold (``bar``) bounds a neighbor's basket count, so only those size bands are joined.
    It also sets the fraction of the item's wide baskets that a neighbor must share, and a pair
    that reaches this fraction overall must reach it within at least one bitmask word.
    """
    threshold = col("bar") * (1 - _ROUNDING_TOLERANCE)
    basket_count = col("baskets")
    min_size = greatest(threshold * basket_count, lit(max(min_shared, 1)))
    max_size = try_divide("wide", threshold) + col("wide") - basket_count
    last_band = least(_size_band(max_size), candidates.agg(F.max("band")).scalar())
    min_overlap = greatest(
        threshold * (basket_count + col("partner_baskets")) / (1 + threshold),
        lit(min_shared),
    )
    word_overlap = expr("bit_count(bits & partner_bits)")
    return (
        _repartition_for_parallelism(
            query_items.filter(col("wide") >= min_size).withColumn(
                "last_band", last_band
            )
        )
        .withColumn("band", explode(sequence(_size_band(min_size), "last_band")))
        .join(candidates, ["word", "band"])
        .filter(word_overlap * col("wide") >= min_overlap * bit_count("bits"))
        .filter((col("partner_wide") >= min_overlap) & (col("item") != col("partner")))
        .select("item", "partner", lit(0).alias("shared"))
        .distinct()
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    min_baskets: int,
    one_in: int,
    wide: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find pairs and triples in at least ``min_baskets`` baskets with support >= ``1 / one_in``.

    Returns ``item_1`` to ``item_3`` in ascending order, ``baskets``, ``support`` and ``lift``. As
    in Apriori (Agrawal and Srikant, 1994), infrequent items are pruned and only frequent pairs are
    extended. Baskets with more than ``wide`` items are never enumerated. A candidate itemset must
    either occur in a narrow basket or consist of items that are frequent in wide baskets alone.
    """
    basket_items = materialize(basket_items)
    total_baskets = basket_items.select(*basket_keys).distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets / one_in))
    item_counts = basket_items.groupBy("item").agg(count("*").alias("shared"))
    item_counts = broadcast_if_small(item_counts.filter(col("shared") >= min_count))
    frequent_items = basket_items.join(item_counts, "item", "left_semi")
    narrow_items, masks, wide_count = _split_wide_baskets(
        frequent_items, basket_keys, wide
    )
    hinted_masks = broadcast_if_small(masks) if wide_count else None

    def filter_frequent(
        narrow_itemsets: DataFrame, wide_itemsets: Sequence[DataFrame], cols: list[str]
    ) -> DataFrame:
        candidate_dfs = [
            narrow_itemsets.select(*cols, lit(1).alias("is_listed")),
            *wide_itemsets,
        ]
        counts = (
            union_all(candidate_dfs)
            .groupBy(cols)
            .agg(count("is_listed").alias("shared"))
        )
        candidates = scratch_table(
            counts.filter(col("shared") >= min_count - wide_count)
        )
        if not wide_count:
            return candidates
        total_counts = _add_wide_basket_counts(candidates, cols, hinted_masks)
        return scratch_table(total_counts.filter(col("shared") >= min_count))

    item_cols = first_col, second_col, third_col = ["item_1", "item_2", "item_3"]
    item_lists = materialize(
        _repartition_for_parallelism(_collect_item_lists(narrow_items, basket_keys))
    )
    narrow_pairs = _explode_next_item(
        _explode_next_item(item_lists, first_col), second_col
    )
    wide_pairs = (
        [_find_wide_basket_pairs(masks, min_count).toDF(first_col, second_col)]
        if wide_count >= min_count
        else []
    )
    pairs = filter_frequent(narrow_pairs, wide_pairs, [first_col, second_col])

    pair_keys = broadcast_if_small(pairs.drop("shared"))
    narrow_triples = _explode_next_item(
        _semi_join_pairs(narrow_pairs, pair_keys, first_col, second_col), third_col
    )
    narrow_triples = _semi_join_pairs(
        _semi_join_pairs(narrow_triples, pair_keys, first_col, third_col),
        pair_keys,
        second_col,
        third_col,
    )
    triples = filter_frequent(
        narrow_triples, [_find_triangles(df, third_col) for df in wide_pairs], item_cols
    )
    return _with_lift(
        union_all([pairs, triples]), item_cols, item_counts, total_baskets
    )


def _semi_join_pairs(df: DataFrame, pairs: DataFrame, *pair_cols: str) -> DataFrame:
    return df.join(pairs.toDF(*pair_cols), list(pair_cols), "left_semi")


def _find_wide_basket_pairs(masks: DataFrame, min_count: int) -> DataFrame:
    """Find item pairs that share at least ``min_count`` of the baskets in ``masks``."""
    wide_counts = masks.groupBy("item").agg(F.sum(bit_count("bits")).alias("wide"))
    frequent_masks = scratch_table(
        masks.join(wide_counts.filter(col("wide") >= min_count), "item", "left_semi")
    )
    return scratch_table(
        _repartition_for_parallelism(frequent_masks)
        .join(
            broadcast_if_small(frequent_masks.toDF("other", "word", "other_bits")),
            "word",
        )
        .filter("item < other AND (bits & other_bits) != 0")
        .groupBy("item", "other")
        .agg(expr("sum(bit_count(bits & other_bits)) AS shared"))
        .filter(col("shared") >= min_count)
        .drop("shared")
    )


def _find_triangles(pairs: DataFrame, third_col: str) -> DataFrame:
    """Find triples, with items in ascending order, whose three pairs are all in ``pairs``."""
    (first_col, second_col), pair_keys = pairs.columns, broadcast_if_small(pairs)
    triples = _repartition_for_parallelism(pairs).join(
        pair_keys.toDF(second_col, third_col), second_col
    )
    return _semi_join_pairs(triples, pair_keys, first_col, third_col)


def _add_wide_basket_counts(
    itemsets: DataFrame, item_cols: Sequence[str], masks: DataFrame
) -> DataFrame:
    """Add to ``shared`` the number of baskets in ``masks`` that contain the whole itemset."""
    first_col, *other_cols = item_cols
    overlaps = itemsets.join(masks.toDF(first_col, "word", "common"), first_col)
    for name in other_cols:
        overlaps = overlaps.join(masks.toDF(name, "word", "bits"), [name, "word"])
        overlaps = overlaps.withColumn("common", expr("common & bits")).drop("bits")
    counts = itemsets.unionByName(
        overlaps.select(*item_cols, bit_count("common").alias("shared"))
    )
    return counts.groupBy(*item_cols).agg(F.sum("shared").alias("shared"))


def _with_lift(
    itemsets: DataFrame,
    item_cols: Sequence[str],
    item_counts: DataFrame,
    total_baskets: int,
) -> DataFrame:
    support = col("shared") / max(total_baskets, 1)
    expected_support = lit(1.0)
    for name in item_cols:
        item_support = item_counts.select("item", support).toDF(name, f"{name}_support")
        itemsets = itemsets.join(item_support, name, "left")
        expected_support *= coalesce(f"{name}_support", lit(1.0))
    return itemsets.select(
        *item_cols,
        *alias_columns(
            baskets=col("shared"), support=support, lift=support / expected_support
        ),
    )
