"""Connected components and PageRank on edge lists, with checkpoints to truncate lineage."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from playmart.operators.joins import (
    null_safe_join,
    alias_columns,
    union_all,
    with_group_aggregates,
)
from playmart.operators.numbering import number_rows
from playmart.session import materialize, estimate_partitions, scratch_table

EDGES_PER_SHARD = 20_000
EDGES_PER_PARTITION = 50_000
ITERATIONS_PER_CHECKPOINT = 4

_TELEPORT_NODE = -1


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edge_list`` has one column per endpoint. Alternates large-star and small-star steps (Kiveris
    et al., 2014). The edge count never grows, and each iteration halves the length of a chain.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    ).filter("node != root")
    edges = scratch_table(edges.distinct())
    while True:
        next_edges = _small_star(_large_star(edges))
        observation = Observation()
        edges = scratch_table(
            next_edges.observe(observation, count_if("moved").alias("moves")).drop(
                "moved"
            )
        )
        if not observation.get["moves"]:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbor of its smaller endpoint."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    return null_safe_join(edges, min_neighbors, ["root"], "left").select(
        "node",
        coalesce("onward", "root").alias("root"),
        isnotnull("onward").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    is_min_neighbor = col("root") == col("least")
    return (
        with_group_aggregates(edges, ["node"], least=F.min("root"))
        .groupBy(when(is_min_neighbor, col("node")).otherwise(col("root")), "least")
        .agg(bool_or(col("moved") | ~is_min_neighbor))
        .toDF("node", "root", "moved")
    )


def pagerank(
    edge_list: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node`` from (source, target, weight) edges.

    Dangling nodes distribute their score evenly across all nodes. Each score has two components:
    contributions from incoming edges, and a base score common to all nodes. The base score is
    stored once, on a virtual teleport node, so an iteration is just one join and one aggregation.
    The edges are partitioned once, and only the scores are shuffled afterwards.
    """
    weighted_edges = materialize(edge_list.toDF("source", "target", "weight"))
    endpoints = union_all(
        [weighted_edges, weighted_edges.select(col("target").alias("source"))]
    )
    nodes, _, num_nodes = number_rows(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outflow")), "id"
    )
    edges = _shard_edges(
        _transition_probabilities(weighted_edges, nodes), edges_per_shard
    ).persist()

    is_teleport = col("id") == _TELEPORT_NODE
    inflow = damping * F.sum("inflow")
    uniform_rank = 1 / max(num_nodes, 1)
    next_rank = (
        when(is_teleport, (1 - damping + inflow) * uniform_rank)
        .otherwise(inflow)
        .alias("part")
    )
    partial_ranks = edges.filter(
        is_teleport & (col("target") == _TELEPORT_NODE)
    ).select(
        "id", col("target_shards").alias("shards"), lit(uniform_rank).alias("part")
    )
    try:
        for remaining in reversed(range(iterations)):
            shard_ranks = partial_ranks.selectExpr(
                "id", "explode(sequence(0L, shards - 1)) AS shard", "part"
            )
            partial_ranks = (
                edges.join(shard_ranks.hint("shuffle_hash"), ["id", "shard"])
                .selectExpr(
                    "target AS id", "target_shards AS shards", "part * chance AS inflow"
                )
                .groupBy("id", "shards")
                .agg(next_rank)
            )
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                partial_ranks = materialize(partial_ranks)
    finally:
        edges.unpersist()
    score = partial_ranks.filter(is_teleport).select("part").scalar() + coalesce(
        "part", lit(0.0)
    )
    return nodes.join(partial_ranks, "id", "left").select(
        alias_columns(node=col("source"), score=score)
    )


def _transition_probabilities(weighted_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the probability (``chance``) of each ``id`` to ``target`` transition.

    Includes transitions to and from the teleport node. Dangling nodes send it their whole score.
    Since it represents every node's base score, its weight to a target is the sum of all
    probabilities into that target. A self-loop keeps it in the result even if it has no inflow.
    """
    targets = nodes.selectExpr("source AS target", "id AS target_id")
    indexed_edges = null_safe_join(
        null_safe_join(weighted_edges, nodes, ["source"]), targets, ["target"]
    )
    transitions = (
        indexed_edges.selectExpr(
            "id", "target_id AS target", "weight / outflow AS chance"
        )
        .union(
            nodes.filter("outflow IS NULL").select("id", lit(_TELEPORT_NODE), lit(1.0))
        )
        .union(
            nodes.filter("id = 0").select(
                lit(_TELEPORT_NODE), lit(_TELEPORT_NODE), lit(0.0)
            )
        )
    )
    with_teleport = transitions.withColumn(
        "id", explode(array("id", lit(_TELEPORT_NODE)))
    )
    return materialize(
        with_teleport.groupBy("id", "target").agg(F.sum("chance").alias("chance"))
    )


def _shard_edges(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    """Partition edges by source, salting high-degree nodes into shards of bounded size."""
    shard_counts = edges.groupBy("id").agg(
        ceil(count("*") / edges_per_shard).alias("shards")
    )
    target_shard_counts = shard_counts.toDF("target", "target_shards")
    with_counts = null_safe_join(
        null_safe_join(edges, shard_counts, ["id"]), target_shard_counts, ["target"]
    )
    sharded = with_counts.withColumn("shard", pmod(xxhash64("target"), "shards")).drop(
        "shards"
    )
    num_partitions = estimate_partitions(
        edges.sparkSession, edges.count(), EDGES_PER_PARTITION
    )
    return sharded.repartition(num_partitions, "id", "shard")
