"""Start streaming queries that write to a warehouse, and replay archived deliveries through them.

Plays can arrive months late and must not be lost, so these jobs never drop rows by watermark.
Each micro-batch commits under a load name derived from its batch ID. Retries are idempotent:
a batch that Spark reruns after a restart checks the commit log and skips completed writes.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.calendar import distinct_dates
from playmart.operators.joins import union_all
from playmart.session import new_scratch_folder
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import Table

BatchStep = Callable[[Warehouse, DataFrame, str], None]

MAX_STATE_FOLDERS = 32
REPLAY_WAVES = 3


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    step: BatchStep,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``step`` with the warehouse, each micro-batch and its load name.

    ``every`` is the trigger interval, such as ``"10 minutes"``. If omitted, the query processes
    all available data and stops. The checkpoint is stored in the folder of ``table``, so
    resetting the table also resets the checkpoint.
    """
    warehouse.claim(table)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: step(warehouse, batch_df, f"batch-{batch_id}")
        )
        .option("checkpointLocation", f"{warehouse.path(table)}/_stream")
        .trigger(**trigger)
        .start()
    )


def append_state(
    warehouse: Warehouse, table: Table, rows: DataFrame, load: str, **metadata
) -> None:
    """Idempotently append a micro-batch to a state table, compacting the table as needed.

    Only earlier batches are compacted, so a retried batch can still read its own rows.
    """
    if not warehouse.is_committed(table, load):
        warehouse.compact(table, MAX_STATE_FOLDERS)
        warehouse.put(table, rows, load, **metadata)


def delivery_wave_filters(
    *source_dfs: DataFrame, num_waves: int = REPLAY_WAVES
) -> Iterator[Column]:
    """Yield filters that split ``source_dfs`` into delivery date ranges (waves), earliest first."""
    delivery_dates = distinct_dates(union_all(source_dfs), "delivery_date")
    for wave_dates in batched(
        delivery_dates, max(1, math.ceil(len(delivery_dates) / num_waves))
    ):
        yield col("delivery_date").between(wave_dates[0], wave_dates[-1])


def replay(
    job: Callable[..., StreamingQuery], warehouse: Warehouse, *source_dfs: DataFrame
) -> None:
    """Replay archived ``source_dfs`` through a streaming job in delivery order.

    Input is written in waves. The job stops after each one and restarts from its checkpoint.
    """
    spark = warehouse.spark
    sources_by_path = {new_scratch_folder(spark, "inbox"): df for df in source_dfs}
    for wave_filter in delivery_wave_filters(*source_dfs):
        for path, df in sources_by_path.items():
            df.filter(wave_filter).write.mode("append").parquet(path)
        streams = [
            spark.readStream.schema(df.schema).parquet(path)
            for path, df in sources_by_path.items()
        ]
        job(warehouse, *streams).awaitTermination()
