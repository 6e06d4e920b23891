"""Tests that every dimension join strategy returns the same rows as a plain join."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from playmart.analytics import queries as analytics
from playmart.operators import dimensions
from playmart.operators.dimensions import BROADCAST_BYTES_CONF_KEY
from playmart.plans import stage_queries, upkeep_queries
from playmart.quality import queries as quality
from playmart.session import planned_bytes, scratch_table, settings
from playmart.streaming import queries as streams
from tests.support import assert_same_table, expected, make_df, holds

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def with_broadcast_limit(spark, limit: int):
    return settings(
        spark, NO_AUTOMATIC_BROADCAST | {BROADCAST_BYTES_CONF_KEY: str(limit)}
    )


def test_fits_broadcast_uses_uncompressed_size(spark):
    df = scratch_table(
        spark.range(2000, numPartitions=1).withColumn("text", lit("x" * 1000))
    )
    assert planned_bytes(df) < 100_000
    with with_broadcast_limit(spark, 1_000_000):
        assert not dimensions.fits_broadcast(df)
    with with_broadcast_limit(spark, 3_000_000):
        assert dimensions.fits_broadcast(df)


def test_large_compressed_dimension_is_not_broadcast_by_default(spark):
    padded_df = spark.range(30_000).selectExpr(
        "id AS key", "repeat('x', 10000) AS text"
    )
    dim_df = scratch_table(padded_df)
    assert planned_bytes(dim_df) < 10 * 2**20
    fact_df = spark.range(10**8).toDF("key")
    for joined_df in (
        fact_df.join(dimensions.broadcast_if_small(dim_df), "key"),
        fact_df.join(dimensions.broadcast_if_small(dim_df.coalesce(8)), "key"),
    ):
        assert (
            "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize(
    "limit", [0, 2000, 10**6], ids=["none fits", "one fits", "both fit"]
)
@pytest.mark.parametrize("sampled_share", [0.0, 0.1, 1.0])
def test_join_returns_all_matches_for_hot_and_rare_keys(spark, limit, sampled_share):
    rng = random.Random(3)
    names = ["a", "b", "c", None]
    lengths = [0.0, -0.0, None, *map(float, range(1, 40))]
    fact_rows = [(rng.choice(names), rng.choice(lengths), n) for n in range(200)]
    fact_rows += [("a", 1.0, -1)] * 100
    name_dim_rows = [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    length_dim_rows = [(1.0, -1), *((rng.choice(lengths), n) for n in range(80))]
    with with_broadcast_limit(spark, limit):
        joined_df = dimensions.join_dimensions(
            make_df(spark, "name string, length double, n int", fact_rows),
            make_df(spark, "name string, x int", name_dim_rows),
            make_df(spark, "length double, y int", length_dim_rows),
            sampled_share=sampled_share,
        )
        expected_rows = [
            (n, x, y)
            for name, length, n in fact_rows
            for dim_name, x in name_dim_rows
            for dim_length, y in length_dim_rows
            if None not in (name, length) and (name, length) == (dim_name, dim_length)
        ]
        assert holds(joined_df.select("n", "x", "y"), *expected_rows)


def test_hot_key_does_not_skew_partitions(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    fact_df = spark.range(60_000, numPartitions=8).select(
        key, lit("a wide row").alias("text")
    )
    large_dim_df = spark.range(60_000).selectExpr("id AS key", "-id AS value")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with with_broadcast_limit(spark, 100_000), settings(spark, no_coalesce_conf):
        counts_df = (
            dimensions.join_dimensions(fact_df, large_dim_df)
            .groupBy(spark_partition_id())
            .count()
        )
        sizes = [size for _, size in counts_df.collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 6000


def test_hot_artist_with_rare_songs_does_not_skew_partitions(spark):
    plays_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS artist",
        "id AS song",
        *(f"'wide' AS text_{n}" for n in range(3)),
    )
    artists_df, songs_df = (spark.range(60_000).toDF(key) for key in ("artist", "song"))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with with_broadcast_limit(spark, 100_000), settings(spark, no_coalesce_conf):
        joined_df = dimensions.join_dimensions(plays_df, songs_df, artists_df)
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 60_000 and max(sizes) < 6000


@pytest.mark.parametrize(
    "query, form",
    [
        (stage_queries.fact_candidates, "fact_candidates"),
        (upkeep_queries.songplays_as_of_catalog, "songplays_as_of_delivery"),
        (upkeep_queries.songplays_catalog_backfill, "backfill_changes"),
        (quality.missing_catalog_songs, "missing_songs"),
        (quality.song_artist_mismatches, "song_artist_mismatches"),
        (quality.audit_foreign_keys, "foreign_key_findings"),
        (quality.orphan_references, "orphan_references"),
        (analytics.star_join_all_dims, "joined_star"),
        (streams.stream_plays_await_catalog, "resolved_plays"),
    ],
)
def test_results_match_with_broadcast_disabled(spark, odd_archive, query, form):
    with with_broadcast_limit(spark, 0):
        assert_same_table(query(spark, odd_archive), expected(odd_archive, form))
