"""Load JSON records into the staging tables. Each load is fully validated before it commits."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from playmart.functions.numeric import sum_where
from playmart.operators.calendar import distinct_dates
from playmart.session import run_in_parallel, materialize, ensure_parallelism
from playmart.sources import json_files, json_records
from playmart.sources.archive import Archive
from playmart.sources.json_records import BLANK, Feed
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS


class LoadError(Exception):
    """Raised when a load fails validation, e.g. too many bad records. Nothing is staged."""


def write_load(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    load_id: str,
    max_errors: int | None = 0,
) -> dict:
    """Write the valid records read from files and quarantine the bad ones.

    Each record is parsed once and persisted in typed form until both tables are written. Returns
    the metadata needed to commit the load.

    Raises:
        LoadError: More than ``max_errors`` records are bad. ``None`` disables the limit.
    """
    is_bad = json_records.is_bad()
    metrics = Observation()
    parsed = json_records.check(records, feed).withColumn(
        "body", when(is_bad, col("body"))
    )
    observed = parsed.persist(StorageLevel.DISK_ONLY).observe(
        metrics, count_if(is_bad).alias("bad")
    )
    try:
        metadata = warehouse.write(
            feed.table, json_records.good_rows(observed, feed), load_id
        )
        error_count = 0
        if metrics.get["bad"]:
            errors = json_files.locate_errors(parsed, feed)
            error_count = warehouse.put(
                LOAD_ERRORS, errors, f"{load_id}-{feed.source}"
            )["rows"]
    finally:
        parsed.unpersist()
    if max_errors is not None and error_count > max_errors:
        warehouse.discard(feed.table, load_id)
        raise LoadError(
            f"{feed.source}: {error_count} bad records, but {max_errors} allowed; "
            f"see the table {LOAD_ERRORS.name}"
        )
    return {**metadata, "bad_records": error_count}


def load_records(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    load_id: str,
    max_errors: int | None = 0,
) -> None:
    """Append file records to the feed's staging table, unless ``load_id`` is already committed."""
    if not warehouse.is_committed(feed.table, load_id):
        warehouse.commit(
            feed.table,
            load_id,
            **write_load(warehouse, feed, records, load_id, max_errors),
        )


def load_folder(
    warehouse: Warehouse, feed: Feed, folder: str, max_errors: int | None = 0
) -> None:
    """Append the records from all files under ``folder`` to the feed's staging table."""
    records = json_files.read_records(warehouse.spark.read, folder, feed)
    load_records(
        warehouse, feed, records, warehouse.next_load(feed.table, "files"), max_errors
    )


def load_archive(warehouse: Warehouse, archive: Archive) -> None:
    """Append an archive's typed log events and song records to their staging tables."""
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(STAGING_EVENTS, archive.log_events),
        lambda: warehouse.append(STAGING_SONGS, archive.song_records),
    )


def load_clean_deliveries(
    warehouse: Warehouse, feed: Feed, records: DataFrame
) -> DataFrame:
    """Stage each daily delivery in archived ``records`` atomically, skipping any with errors.

    One pass validates all deliveries and a second appends the valid ones, so the cost does not
    depend on the number of deliveries. Returns one row per delivery with its counts and commit
    status. Nothing is committed unless the written row count matches that report.
    """
    parsed = json_records.check(ensure_parallelism(records), feed)
    outcomes = json_records.summarize_outcomes(parsed, "delivery_date", "file_path")
    counts = outcomes.groupBy("delivery_date").agg(
        count_distinct("file_path").alias("files"),
        sum_where(col("outcome") != BLANK, "records").alias("records"),
        sum_where(json_records.is_bad(), "records").alias("bad_records"),
    )
    deliveries = materialize(counts.withColumn("committed", col("bad_records") == 0))
    valid_dates = distinct_dates(deliveries.filter("committed"), "delivery_date")
    valid_records = parsed.filter(col("delivery_date").isin(valid_dates))

    load_id = warehouse.next_load(feed.table, "deliveries")
    warehouse.put(
        LOAD_ERRORS, json_records.errors(outcomes, feed), f"{load_id}-{feed.source}"
    )
    metadata = warehouse.write(
        feed.table, json_records.good_rows(valid_records, feed), load_id
    )
    rows_staged = (
        when(col("committed"), col("records")).otherwise(0).alias("rows_staged")
    )
    if metadata["rows"] != (deliveries.agg(F.sum(rows_staged)).first()[0] or 0):
        warehouse.discard(feed.table, load_id)
        raise LoadError(f"{feed.source}: the records changed while they were loaded")
    warehouse.commit(feed.table, load_id, deliveries=valid_dates, **metadata)
    return deliveries.select(lit(feed.source).alias("source"), "*", rows_staged)
