"""Deduplicate a stream of plays, regardless of how often or how late duplicates arrive."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.joins import null_safe_join
from playmart.plans import star
from playmart.session import scratch_table, settings
from playmart.streaming import runner
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import STAGING_EVENTS, Table

# Together, these columns form the deduplication key.
UNIQUE_PLAYS = Table(
    "unique_plays",
    STAGING_EVENTS.subset(
        "userid", "sessionid", "iteminsession", "ts", "artist", "song", "length"
    ),
)

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Concurrent query starts would restore each other's overrides instead of the original settings.
_start_lock = threading.Lock()


def pass_on_once(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each play to ``UNIQUE_PLAYS`` in the first micro-batch that contains it.

    Duplicates can arrive at any time, so the state store keeps one entry per play on disk; a batch
    only pays for its own lookups. An aggregation is used rather than ``dropDuplicates`` because
    partial aggregation collapses duplicates before the shuffle. In a stream, ``current_timestamp``
    identifies the batch and is stable across retries. If the clock stalls or moves backwards
    between two batches, the later batch is deduplicated against the stored plays instead.

    The state partition count is fixed to the session's shuffle partition count at the first start.
    """
    new_plays = (
        star.plays(events, "ts")
        .withColumn("batch_time", current_timestamp())
        .groupBy(UNIQUE_PLAYS.columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first_seen = last_seen")
    )
    with _start_lock, settings(events.sparkSession, _ROCKSDB_SETTINGS):
        return runner.start(new_plays, warehouse, UNIQUE_PLAYS, append_new, every)


def append_new(warehouse: Warehouse, plays: DataFrame, load: str) -> None:
    """Append the plays considered new because their ``first_seen`` equals the batch timestamp.

    The batch is consumed even if the load is already committed; otherwise state would not advance.
    """
    plays = scratch_table(plays)
    high_water_mark = warehouse.receipts(UNIQUE_PLAYS).latest("clock", 0)
    batch_time = plays.agg(F.max(unix_micros("first_seen"))).first()[0]
    if batch_time is not None and batch_time <= high_water_mark:
        plays = null_safe_join(
            plays, warehouse.read(UNIQUE_PLAYS), UNIQUE_PLAYS.columns, "left_anti"
        )
    warehouse.append(
        UNIQUE_PLAYS, plays, load, clock=max(high_water_mark, batch_time or 0)
    )
