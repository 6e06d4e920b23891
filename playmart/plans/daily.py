"""Daily job that loads one day's JSON files into staging and then into the star schema."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playmart.plans import etl, incremental
from playmart.plans.backfill import backfill
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, STAGING_EVENTS, STAGING_TABLES


def load_delivery(
    warehouse: Warehouse,
    sources: etl.Sources,
    day: date,
    correct_earlier_plays: bool = False,
) -> None:
    """Stage the files delivered on ``day`` and apply them to the star schema idempotently.

    With ``correct_earlier_plays``, the day's song metadata also backfills plays from earlier
    deliveries. Enabling it every day keeps the fact table consistent with a full reload.
    """
    load_name = _load_name(day)
    etl.Run(warehouse, load_name).load_staging(sources)
    events, song_records = (
        warehouse.read_load(table, load_name).withColumn("delivery_date", lit(day))
        for table in STAGING_TABLES
    )
    if correct_earlier_plays:
        backfill(warehouse, _read_applied_events(warehouse), song_records)
    incremental.apply_deliveries(warehouse, events, song_records)


def _load_name(day: date) -> str:
    return f"delivery-{day}"


def _read_applied_events(warehouse: Warehouse) -> DataFrame:
    """Read the staged events from runs and deliveries already applied to the fact table."""
    applied_loads = {
        *map(_load_name, incremental.get_applied_deliveries(warehouse)),
        *warehouse.fact(SONGPLAYS, "staged_loads"),
    }
    return warehouse.read(STAGING_EVENTS, lambda folder: folder.load in applied_loads)
