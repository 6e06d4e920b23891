"""Streaming ingestion that reuses the batch staging and star schema logic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.plans import etl, staging, star
from playmart.sources import json_files
from playmart.sources.json_records import Feed
from playmart.streaming import runner
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import DATED_USERS, SONGPLAYS, USERS


def load_files(
    warehouse: Warehouse, feed: Feed, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stage each JSON file under ``folder`` once, quarantining bad records instead of failing."""

    def stage_batch(warehouse: Warehouse, batch_df: DataFrame, load: str) -> None:
        staging.load_records(warehouse, feed, batch_df, load, max_errors=None)

    records = json_files.read_records(warehouse.spark.readStream, folder, feed)
    return runner.start(records, warehouse, feed.table, stage_batch, every)


def append_songplays(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join incoming plays to the artist and song dimensions and append them to the fact table.

    Each micro-batch rereads the dimensions to pick up catalog merges since the previous batch.
    """

    def append_batch(warehouse: Warehouse, plays: DataFrame, load: str) -> None:
        etl.Run(warehouse, load).fill_fact(plays)

    return runner.start(
        star.plays(events, "userid"), warehouse, SONGPLAYS, append_batch, every
    )


def keep_users(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the users dimension from plays that may arrive out of order.

    Each micro-batch appends only its latest record per user. Reads deduplicate across batches,
    and periodic compaction drops the superseded records.
    """

    def append_batch(warehouse: Warehouse, snapshots: DataFrame, load: str) -> None:
        runner.append_state(
            warehouse, DATED_USERS, DATED_USERS.settle(snapshots), load, is_ahead=True
        )

    return runner.start(
        star.extract_user_snapshots(events), warehouse, USERS, append_batch, every
    )
