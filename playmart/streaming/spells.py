"""Sessionize each user's plays into listening spells, split on gaps longer than 30 minutes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.ordered import merge_intervals
from playmart.plans import star
from playmart.streaming import runner
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import BIGINT, TIMESTAMP, Table, by_week, schema

INACTIVITY_GAP = timedelta(minutes=30)


def _merge_spell_intervals(spells: DataFrame) -> DataFrame:
    return merge_intervals(
        spells, "userid", "spell_start", "spell_end", "plays", INACTIVITY_GAP
    )


SPELLS = Table(
    "listening_spells",
    schema(userid=BIGINT, spell_start=TIMESTAMP, spell_end=TIMESTAMP, plays=BIGINT),
    partitioned_by=by_week("spell_start"),
    settle=_merge_spell_intervals,
)


def keep_spells(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SPELLS``, including open spells. Late plays may extend or merge existing ones."""
    plays = star.plays(events, "userid", "ts").select("userid", "ts")
    return runner.start(plays, warehouse, SPELLS, merge_batch, every)


def merge_batch(warehouse: Warehouse, plays: DataFrame, load: str) -> None:
    """Sessionize a micro-batch and append its spells without reading the stored ones.

    Merging is order-independent, so spells from different batches are merged on read. The result
    is persisted once a weekly partition has enough folders to trigger compaction.
    """
    intervals = plays.selectExpr(
        "userid", "ts AS spell_start", "ts AS spell_end", "1L AS plays"
    )
    runner.append_state(warehouse, SPELLS, _merge_spell_intervals(intervals), load)
