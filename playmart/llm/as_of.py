"""An as-of join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    last,
    lit,
    spark_partition_id,
    struct,
)

from playmart.functions.nulls import all_not_null
from playmart.operators.joins import union_all
from playmart.session import scratch_table


def join_as_of(
    probes: DataFrame,
    versions: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    strictly_earlier: bool = False,
) -> DataFrame:
    """Add a ``version`` struct to each probe row: the latest version of its key as of its time.

    The struct holds ``time_col`` and the other non-key columns of ``versions``, whose greatest
    values break ties. It is null if there is no match, or if a join key or the time is null.

    Instead of being joined, both inputs are unioned and range-partitioned into evenly sized
    blocks, which can split a hot key or timestamp. Versions are forward-filled within each block,
    and a single seed row propagates the latest version across each block boundary.
    """
    value_cols = [
        name for name in versions.columns if name not in (*join_keys, time_col)
    ]
    version_structs = versions.filter(all_not_null(*join_keys, time_col)).select(
        *join_keys, time_col, struct(time_col, *value_cols).alias("version")
    )
    combined = union_all(
        df.withColumns({"_is_probe": lit(is_probe), "_source": spark_partition_id()})
        for df, is_probe in ((probes, True), (version_structs, False))
    )
    sort_cols = [time_col, col("_is_probe") != strictly_earlier, "version"]
    partitioned = combined.repartitionByRange(*join_keys, *sort_cols, "_source")
    blocks = scratch_table(partitioned.withColumn("_block", spark_partition_id()))

    keyed_version = struct(*join_keys, "version")
    block_bounds = blocks.groupBy("_block").agg(
        array(F.min(keyed_version), F.max(keyed_version)).alias("ends")
    )
    frame_start = Window.unboundedPreceding
    prior_blocks_window = (
        Window.partitionBy(*join_keys).orderBy("_block").rangeBetween(frame_start, -1)
    )
    seed_rows = block_bounds.select("_block", inline("ends")).withColumn(
        "version", F.max("version").over(prior_blocks_window)
    )
    fill_window = (
        Window.partitionBy(*join_keys, "_block")
        .orderBy(sort_cols)
        .rowsBetween(frame_start, 0)
    )
    return (
        union_all([blocks, seed_rows])
        .withColumn("version", last("version", ignorenulls=True).over(fill_window))
        .filter("_is_probe")
        .select(*probes.columns, "version")
    )
