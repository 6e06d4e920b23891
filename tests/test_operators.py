"""Tests that compare operators with brute-force references on data spanning blocks and shards."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when
from playmart.operators import baskets, communities, graphs
from playmart.operators.calendar import is_on_dates
from playmart.operators.communities import detect_bipartite_communities
from playmart.operators.edit_distance import join_within_edits
from playmart.operators.joins import with_group_aggregates
from playmart.operators.numbering import number_in_order, number_rows, repeat_rows
from playmart.operators.ranking import keep_max_per_key
from playmart.operators.set_similarity import find_similar_sets
from playmart.session import planned_bytes, scratch_table, settings
from tests.support import parse_timestamp, to_multiset, day, make_df, holds

NOON = parse_timestamp("2018-11-22 12:00")


@pytest.fixture
def pick():
    return random.Random(7)


def test_group_aggregates_treat_null_key_as_a_group(spark):
    df = make_df(spark, "key string, n long", [("a", 1), (None, 2), (None, 3)])
    totals_df = with_group_aggregates(df, ["key"], total=F.sum("n"))
    assert holds(totals_df, ("a", 1, 1), (None, 2, 5), (None, 3, 5))


def test_keep_max_per_key_keeps_ties_and_drops_duplicates(spark):
    rows = [
        (1, "x", 2, 5),
        (1, "x", 2, 5),
        (1, "y", 2, 5),
        (1, "z", 2, None),
        (1, "z", 1, 9),
    ]
    result_df = keep_max_per_key(
        make_df(spark, "key int, tag string, a int, b int", rows), "key", ["a", "b"]
    )
    assert holds(result_df, (1, "x", 2, 5), (1, "y", 2, 5))


def test_row_numbers_are_ordered_and_contiguous_across_uneven_partitions(spark):
    is_valid = when(col("id") > 0, (col("id") < 30) | (col("id") % 70 == 0))
    numbered_df, rejected_df, next_number = number_rows(
        spark.range(200, numPartitions=9), "n", 5, is_valid
    )
    assert holds(numbered_df, *enumerate([*range(1, 30), 70, 140], 5))
    assert (rejected_df.count(), next_number) == (169, 36)


def test_number_in_order_spreads_duplicates_across_partitions(spark):
    df = spark.range(3000).selectExpr("if(id % 2 = 0, 7, -id) AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_in_order(df, "n")
    assert holds(numbered_df, *enumerate(sorted(value for (value,) in df.collect())))
    assert max(to_multiset(numbered_df, spark_partition_id()).values()) < 750


def test_is_on_dates_handles_date_range_boundaries(spark):
    dates = [day("2018-11-03"), day("2018-11-04"), day("2018-11-06")]
    midnights = [parse_timestamp(f"2018-11-0{n}") for n in range(2, 9)]
    rows = [
        (ts - timedelta(microseconds=offset),) for ts in midnights for offset in (0, 1)
    ]
    df = make_df(spark, "ts timestamp_ntz", rows)
    assert holds(
        df.filter(is_on_dates("ts", dates)),
        *(row for row in rows if row[0].date() in dates),
    )
    assert df.filter(is_on_dates("ts", [])).isEmpty()


def test_is_on_dates_builds_small_predicate_for_many_sparse_dates(spark):
    rows = [(NOON + timedelta(days=n),) for n in range(9000)]
    predicate = is_on_dates("ts", [ts.date() for (ts,) in rows[::3]])
    assert holds(make_df(spark, "ts timestamp_ntz", rows).filter(predicate), *rows[::3])
    assert str(predicate).count(" OR ") < 10


def test_repeat_rows_across_chunks(spark):
    counts_df = make_df(spark, "times long", [(0,), (-1,), (None,), (1,), (3,), (7,)])
    repeated_df = repeat_rows(counts_df, col("times"), "copy", chunk=3)
    assert holds(
        repeated_df, *((times, n + 1) for times in (1, 3, 7) for n in range(times))
    )


def reference_edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for (diagonal, up), b in zip(pairwise(prev_costs), right):
            costs.append(min(diagonal + (a != b), up + 1, costs[-1] + 1))
    return costs[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, pick, max_edits):
    texts = {"".join(pick.choices("ab😀", k=pick.randrange(10))) for _ in range(200)}
    df = make_df(spark, "key int, text string", [(0, text) for text in texts])
    result_df = join_within_edits(
        df, df.toDF("key", "other"), ["key"], "text", "other", max_edits
    )
    distances = [
        (a, b, reference_edit_distance(a, b)) for a, b in product(texts, repeat=2)
    ]
    assert holds(
        result_df.drop("key"), *(row for row in distances if row[2] <= max_edits)
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark, pick):
    nodes = pick.sample(range(400), 400)
    chain = nodes[:250]
    hub = nodes[250:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((hub[0], node) for node in hub),
        *pairwise(cycle + cycle[:1]),
    ]
    result_df = graphs.find_connected_components(make_df(spark, "a int, b int", edges))
    components = (chain, hub, cycle)
    assert holds(
        result_df,
        *((n, min(comp)) for comp in components for n in comp if n != min(comp)),
    )


def test_plan_size_estimates_stay_bounded_on_long_chain(spark, monkeypatch):
    size_estimates = []

    def scratch_table_spy(df):
        df = scratch_table(df)
        size_estimates.append(planned_bytes(df))
        return df

    monkeypatch.setattr(graphs, "scratch_table", scratch_table_spy)
    result_df = graphs.find_connected_components(
        spark.range(1, 20_000).selectExpr("id", "id - 1 AS other")
    )
    assert to_multiset(result_df, "root") == {(0,): 19_999}
    assert 10 < len(size_estimates) < 20 and max(size_estimates) < 10**6


def reference_pagerank(edges, iterations: int) -> dict:
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - out_weights.keys())
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return scores


@pytest.mark.parametrize(
    "sinks", [[], [(3, 50, 2), (0, 51, 1)]], ids=["no sinks", "sinks"]
)
def test_pagerank_with_sharded_hubs_self_loops_and_unreachable_nodes(spark, sinks):
    edges = (
        [(0, n, n + 1) for n in range(9)]
        + [(n, n // 2, 1) for n in range(1, 12)]
        + sinks
    )
    result_df = graphs.pagerank(
        make_df(spark, "a int, b int, w long", edges), 5, edges_per_shard=2
    )
    assert dict(result_df.collect()) == pytest.approx(
        reference_pagerank(edges, 5), rel=1e-12
    )


def test_planted_communities_are_recovered_despite_shared_popular_item(spark, pick):
    edge_weights = Counter()
    for user in range(120):
        edge_weights.update(
            (user, user % 4 * 100 + pick.randrange(12)) for _ in range(14)
        )
        edge_weights.update(
            [(user, 0), (user, pick.randrange(4) * 100 + pick.randrange(12))]
        )
    edges_df = make_df(
        spark,
        "fan int, item int, w long",
        [(*edge, n) for edge, n in edge_weights.items()],
    )
    result = detect_bipartite_communities(edges_df).filter("item != 0").collect()
    assert len({row.community for row in result}) == 4
    assert len({(row.item // 100, row.community) for row in result}) == 4


def test_community_detection_iterates_until_modularity_converges(
    spark, pick, monkeypatch
):
    modularities = []
    original_next_pass = communities._next_pass

    def next_pass_spy(*args):
        users_df, items_df = original_next_pass(*args)
        modularities.append(items_df.agg(F.sum("beyond_chance")).first()[0])
        return users_df, items_df

    monkeypatch.setattr(communities, "_next_pass", next_pass_spy)
    ring_edges = Counter(
        (user, (user + pick.randrange(30)) % 2000) for user in [*range(2000)] * 5
    )
    detect_bipartite_communities(
        make_df(spark, "a int, b int, w long", [(*e, n) for e, n in ring_edges.items()])
    )
    improved = [curr - prev > 1e-6 for prev, curr in pairwise(modularities)]
    assert len(improved) > 5 and improved == [True] * (len(improved) - 1) + [False]


@pytest.fixture(params=[0, 90], ids=["few wide baskets", "many wide baskets"])
def members(pick, request):
    """Return (basket, item) pairs mixing small, popularity-skewed baskets with wide baskets."""
    weights = [1 / (item + 1) for item in range(70)]
    small_baskets = [
        pick.choices(range(70), weights, k=pick.randrange(1, 7)) for _ in range(150)
    ]
    wide_baskets = [
        range(70),
        range(0, 70, 2),
        range(20, 70),
        pick.sample(range(70), 25),
    ]
    wide_weights = [1 / (item + 5) ** 2 for item in range(120)]
    wide_baskets += [
        pick.choices(range(120), wide_weights, k=30) for _ in range(request.param)
    ]
    return {
        (basket, item)
        for basket, items in enumerate(small_baskets + wide_baskets)
        for item in items
    }


def group_pairs(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


@pytest.mark.parametrize("wide", [1, 3, 10, 1000])
def test_nearest_neighbors_are_exact_for_any_wide_basket_threshold(
    spark, members, wide
):
    baskets_by_item = group_pairs((item, basket) for basket, item in members)
    expected_rows = []
    for item, item_baskets in baskets_by_item.items():
        candidates = [
            (
                -len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
                other,
                len(item_baskets & other_baskets),
            )
            for other, other_baskets in baskets_by_item.items()
            if other != item and len(item_baskets & other_baskets) >= 2
        ]
        for rank, (neg_jaccard, other, overlap) in enumerate(sorted(candidates)[:3], 1):
            expected_rows.append((item, other, overlap, -neg_jaccard, rank))
    df = make_df(spark, "basket int, item int", members)
    assert holds(
        baskets.find_nearest_neighbors(df, ["basket"], 3, 2, wide), *expected_rows
    )


@pytest.mark.parametrize("wide", [1, 30, 1000])
def test_frequent_itemsets_match_brute_force(spark, members, wide):
    basket_items = group_pairs(members).values()
    counts = Counter(
        (*itemset, None)[:3]
        for items in basket_items
        for size in (2, 3)
        for itemset in combinations(sorted(items), size)
    )
    df = make_df(spark, "basket int, item int", members)
    result_df = baskets.find_frequent_itemsets(df, ["basket"], 3, 30, wide)
    expected_rows = [
        (*itemset, n) for itemset, n in counts.items() if n * 30 >= len(basket_items)
    ]
    assert holds(result_df.drop("support", "lift"), *expected_rows)


def test_frequent_itemsets_count_wide_baskets_across_multiple_bitmasks(spark):
    basket_items = [range(6)] * 70 + [range(3)] * 80 + [range(3, 6)] * 79
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    df = make_df(spark, "basket int, item int", rows)
    result_df = baskets.find_frequent_itemsets(
        df, ["basket"], min_baskets=150, one_in=1000, wide=3
    )
    expected_itemsets = [(0, 1, None), (0, 2, None), (1, 2, None), (0, 1, 2)]
    assert holds(
        result_df.drop("support", "lift"),
        *((*items, 150) for items in expected_itemsets),
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)])
def test_similarity_join_matches_brute_force(spark, members, threshold):
    sets = {
        owner: items for owner, items in group_pairs(members).items() if len(items) >= 2
    }
    expected_rows = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    df = make_df(spark, "owner int, item int", members)
    result_df = find_similar_sets(
        df, "owner", ["item"], threshold, min_size=2, items_per_block=8
    )
    assert expected_rows and to_multiset(result_df.drop("similarity")) == Counter(
        expected_rows
    )
