"""Incrementally update the star schema from new deliveries without duplicating rows.

The dimensions keep enough state that earlier deliveries are never reread. The jobs work on an
empty warehouse or one populated by a full run, and are safe to rerun after an interruption.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    to_date,
    when,
)

from playmart.operators.calendar import distinct_dates, is_on_dates
from playmart.operators.joins import null_safe_join, union_all
from playmart.plans import etl, star
from playmart.session import run_in_parallel
from playmart.warehouse.store import LOAD_COLUMN, Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    TOP_ARTIST_CREDITS,
    DATED_SONGS,
    DATED_USERS,
    SONGPLAYS,
    SONGS,
    TIMES,
    USERS,
    Table,
)


def merge_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert users: newer plays replace a user's rows, ties add rows, older plays are ignored."""
    existing = warehouse.read_with_folders(DATED_USERS).drop(LOAD_COLUMN)
    write_users(
        warehouse,
        DATED_USERS.settle(existing.unionByName(star.extract_user_snapshots(events))),
    )


def write_users(warehouse: Warehouse, dated_users: DataFrame) -> None:
    """Store ``dated_users`` and rewrite the users dimension's own sorted files from it."""
    load_name = warehouse.next_load(DATED_USERS, "merge")
    warehouse.restate(DATED_USERS, dated_users, load_name)
    warehouse.restate(USERS, warehouse.read_load(DATED_USERS, load_name))
    if warehouse.is_behind(USERS):
        warehouse.commit(DATED_USERS, f"{load_name}-copied", periods=[], is_ahead=False)


def preview_top_credits(warehouse: Warehouse, song_records: DataFrame) -> DataFrame:
    """Return the top artist credits that would result from merging ``song_records``."""
    credits = star.extract_artist_credits(song_records)
    return star.select_top_credits(
        warehouse.read(TOP_ARTIST_CREDITS).unionByName(credits)
    )


def merge_artists(warehouse: Warehouse, song_records: DataFrame) -> None:
    """Insert, update and delete artists, ranking credits by latest year, then longest song.

    Top credits are stored separately because they include artists who are excluded from the
    dimension and must remain excluded when songs from earlier years arrive.
    """
    warehouse.restate(TOP_ARTIST_CREDITS, preview_top_credits(warehouse, song_records))
    warehouse.restate(
        ARTISTS, star.artists_from_credits(warehouse.read(TOP_ARTIST_CREDITS))
    )


def deduplicate_songs(song_records: DataFrame) -> DataFrame:
    """Return each distinct song row with its first delivery date."""
    return song_records.groupBy(SONGS.columns).agg(
        F.min("delivery_date").alias("first_delivery")
    )


def find_new_songs(warehouse: Warehouse, song_records: DataFrame) -> DataFrame:
    return null_safe_join(
        deduplicate_songs(song_records),
        warehouse.read(SONGS),
        SONGS.columns,
        "left_anti",
    )


def merge_songs(warehouse: Warehouse, song_records: DataFrame) -> str:
    """Insert the song rows that are not stored yet and return the load name."""
    load_name = warehouse.next_load(SONGS, "merge")
    warehouse.put(DATED_SONGS, find_new_songs(warehouse, song_records), load_name)
    warehouse.append(SONGS, warehouse.read_load(DATED_SONGS, load_name), load_name)
    return load_name


def merge_catalog(warehouse: Warehouse, song_records: DataFrame) -> None:
    run_in_parallel(
        warehouse.spark,
        lambda: merge_songs(warehouse, song_records),
        lambda: merge_artists(warehouse, song_records),
    )


def merge_times(warehouse: Warehouse, events: DataFrame) -> None:
    """Insert new timestamps into the time dimension, reading only the affected dates."""
    new_times = star.times(events)
    if warehouse.folders(TIMES):
        days = distinct_dates(star.plays(events), to_date("ts"))
        is_affected = is_on_dates(TIMES.key, days) | col(TIMES.key).isNull()
        existing = warehouse.read(TIMES).filter(is_affected).select(TIMES.key)
        new_times = null_safe_join(new_times, existing, [TIMES.key], "left_anti")
    warehouse.append(TIMES, new_times)


def get_applied_deliveries(warehouse: Warehouse) -> set[date]:
    """Return the delivery dates that ``append_plays`` has applied to the fact table."""
    return set(map(date.fromisoformat, warehouse.fact(SONGPLAYS, "deliveries")))


def append_plays(warehouse: Warehouse, events: DataFrame) -> str | None:
    """Append plays from unapplied deliveries to the fact table and return the load name, if any.

    Duplicate plays can be valid, so the rows alone cannot show whether a delivery was applied.
    The commit metadata tracks delivery dates instead, and each date is applied once, in full.
    Files are added only to the plays' own date partitions, even for late-arriving data.
    """
    applied = get_applied_deliveries(warehouse)
    days = [
        day for day in distinct_dates(events, "delivery_date") if day not in applied
    ]
    if not days:
        return None
    load_name = f"deliveries-{days[0]}-to-{days[-1]}"
    metadata = etl.write_fact(
        warehouse, events.filter(col("delivery_date").isin(days)), load_name
    )
    warehouse.commit(
        SONGPLAYS, load_name, deliveries=sorted({*applied, *days}), **metadata
    )
    return load_name


def apply_deliveries(
    warehouse: Warehouse, events: DataFrame, song_records: DataFrame
) -> str | None:
    """Update the dimensions, then call ``append_plays``. Existing plays are left unchanged."""
    run_in_parallel(
        warehouse.spark,
        lambda: merge_users(warehouse, events),
        lambda: merge_catalog(warehouse, song_records),
        lambda: merge_times(warehouse, events),
    )
    return append_plays(warehouse, events)


def summarize_affected_days(warehouse: Warehouse, load_name: str | None) -> DataFrame:
    """Return each play date's row count without and with a load, and the load's ``action``."""
    daily_counts = (
        warehouse.read_with_folders(SONGPLAYS)
        .groupBy("play_date")
        .agg(
            count_if(~col(LOAD_COLUMN).eqNullSafe(load_name)).alias("rows_before"),
            count("*").alias("rows_after"),
        )
    )
    action = (
        when(col("rows_before") == 0, "created")
        .when(col("rows_before") == col("rows_after"), "untouched")
        .otherwise("restated")
    )
    return daily_counts.withColumn("action", action)


def with_change_type(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Add a ``change`` column to ``after`` by comparing each key's set of rows with ``before``.

    The value is ``inserted``, ``updated`` or ``unchanged``. A key missing from ``after`` gets one
    row labelled ``deleted``, with all other columns null.
    """
    combined = union_all(
        df.select(*table.columns, lit(is_after).alias("is_after"))
        for df, is_after in ((before, False), (after, True))
    )
    presence = combined.groupBy(table.columns).agg(
        bool_or(~col("is_after")).alias("was"), bool_or("is_after").alias("stays")
    )
    changes = presence.groupBy(table.key).agg(
        when(~bool_or("was"), "inserted")
        .when(~bool_or("stays"), "deleted")
        .when(bool_and(col("was") & col("stays")), "unchanged")
        .otherwise("updated")
        .alias("change")
    )
    deleted = changes.filter(col("change") == "deleted")
    return union_all([null_safe_join(after, changes, [table.key]), deleted])
