"""Community detection on a bipartite graph, without building a one-mode projection.

Fans and items are alternately assigned to the community where their edge weight most exceeds the
expected weight, which increases bipartite modularity (Barber, 2007). Strongly linked communities
are merged between the two steps, so the number of communities need not be known in advance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, struct

from playmart.operators.joins import null_safe_join
from playmart.operators.ranking import top_k
from playmart.session import scratch_table

# Smaller modularity gains are treated as rounding error.
MIN_MODULARITY_GAIN = 1e-9


def detect_bipartite_communities(edge_list: DataFrame) -> DataFrame:
    """Assign each ``item`` in a ``(fan, item, weight)`` edge list to a ``community``.

    Iterates until modularity stops improving. ``degree`` is the item's total edge weight, and
    ``inside`` is the weight from fans in the same community.
    """
    edges = scratch_table(edge_list.toDF("fan", "item", "weight"))
    total = float(edges.agg(F.sum("weight")).first()[0] or 1)
    fans, items = (
        scratch_table(
            edges.groupBy(node_col).agg(F.sum("weight").cast("double").alias("degree"))
        )
        for node_col in ("fan", "item")
    )
    items = items.withColumn("community", col("item"))
    modularity = -1.0
    while True:
        fans, new_items = _next_pass(edges, fans, items, total)
        new_modularity = (new_items.agg(F.sum("beyond_chance")).first()[0] or 0) / total
        if new_modularity < modularity + MIN_MODULARITY_GAIN:
            return items.drop("beyond_chance")
        items, modularity = new_items, new_modularity


def _next_pass(
    edges: DataFrame, fans: DataFrame, items: DataFrame, total: float
) -> tuple[DataFrame, DataFrame]:
    weights = scratch_table(_node_community_weights(edges, "fan", items, "item"))
    fans = scratch_table(_assign_best_community(weights, fans, "fan", items, total))
    merges = scratch_table(_find_community_merges(weights, fans, items, total))
    fans = null_safe_join(fans, merges, ["community"], "left").select(
        "fan", "degree", coalesce("host", "community").alias("community")
    )
    weights = _node_community_weights(edges, "item", fans, "fan")
    return fans, scratch_table(
        _assign_best_community(weights, items, "item", fans, total)
    )


def _node_community_weights(
    edges: DataFrame, node_col: str, neighbors: DataFrame, neighbor_col: str
) -> DataFrame:
    """Sum the edge weights from each node to each community on the other side of the graph."""
    labeled_edges = null_safe_join(
        edges, neighbors.select(neighbor_col, "community"), [neighbor_col]
    )
    return labeled_edges.groupBy(node_col, "community").agg(
        F.sum("weight").alias("inside")
    )


def _community_volumes(nodes: DataFrame, community: str, volume: str) -> DataFrame:
    return nodes.groupBy("community").agg(F.sum("degree")).toDF(community, volume)


def _assign_best_community(
    weights: DataFrame,
    nodes: DataFrame,
    node_col: str,
    neighbors: DataFrame,
    total: float,
) -> DataFrame:
    candidates = null_safe_join(weights, nodes.select(node_col, "degree"), [node_col])
    candidates = null_safe_join(
        candidates, _community_volumes(neighbors, "community", "volume"), ["community"]
    )
    excess_weight = col("inside") - col("degree") * col("volume") / total
    best = top_k(candidates, [node_col], [excess_weight.desc(), "community"], 1)
    return best.select(
        node_col, "community", "degree", "inside", excess_weight.alias("beyond_chance")
    )


def _find_community_merges(
    weights: DataFrame, fans: DataFrame, items: DataFrame, total: float
) -> DataFrame:
    """Map each ``community`` to its highest-gain ``host``, if larger and not itself merging."""
    labeled_weights = null_safe_join(
        weights, fans.select("fan", col("community").alias("host")), ["fan"]
    )
    symmetric_pairs = array(
        struct("community", "host"),
        struct(col("host").alias("community"), col("community").alias("host")),
    )
    community_edges = (
        labeled_weights.filter("community != host")
        .select(inline(symmetric_pairs), "inside")
        .groupBy("community", "host")
        .agg(F.sum("inside").alias("weight"))
    )
    volumes = (
        fans.selectExpr("community", "degree AS fans", "0D AS items")
        .union(items.selectExpr("community", "0D AS fans", "degree AS items"))
        .groupBy("community")
        .agg(F.sum("fans").alias("fans"), F.sum("items").alias("items"))
    )
    candidates = null_safe_join(community_edges, volumes, ["community"])
    candidates = null_safe_join(
        candidates, volumes.toDF("host", "host_fans", "host_items"), ["host"]
    )
    gain = col("weight") - expr("fans * host_items + host_fans * items") / total
    best = top_k(candidates.filter(gain > 0), ["community"], [gain.desc(), "host"], 1)
    merges = best.filter(
        "(host_fans + host_items, host) > (fans + items, community)"
    ).select("community", "host")
    return null_safe_join(
        merges, merges.select(col("community").alias("host")), ["host"], "left_anti"
    )
