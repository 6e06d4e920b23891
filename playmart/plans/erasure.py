"""Erase accounts from a warehouse to satisfy a privacy request or retention policy."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from playmart.operators.calendar import distinct_dates
from playmart.operators.dimensions import broadcast_if_small
from playmart.operators.joins import null_safe_join, union_all
from playmart.plans import star
from playmart.session import run_in_parallel
from playmart.warehouse.store import LOAD_COLUMN, Warehouse
from playmart.warehouse.tables import (
    DATED_USERS,
    REJECTED_SONGPLAYS,
    SONGPLAYS,
    STAGING_EVENTS,
    TIMES,
    USERS,
    Table,
)

ERASED_TABLES = (
    STAGING_EVENTS,
    USERS,
    DATED_USERS,
    TIMES,
    SONGPLAYS,
    REJECTED_SONGPLAYS,
)

# Joins a DataFrame to the keys being erased, using the given join type.
_Matcher = Callable[[DataFrame, str], DataFrame]


def find_dormant_accounts(events: DataFrame, since: str) -> DataFrame:
    """Return each ``userid`` with no events delivered on or after the date ``since``."""
    last_seen = events.groupBy("userid").agg(F.max("delivery_date").alias("day"))
    return (
        last_seen.filter(col("day") < lit(since).cast("date")).select("userid").dropna()
    )


def erase(warehouse: Warehouse, accounts: DataFrame) -> list[str]:
    """Delete all rows for each ``userid`` in ``accounts`` from staging and the star schema.

    Timestamps with no plays by other users are removed from the time dimension. All other rows and
    their ids are preserved, and only loads and date partitions with deletes are rewritten. Staging
    is erased last, so an interrupted erasure is safe to rerun; rerunning a completed one is a
    no-op. Raw text in ``load_errors`` and the streaming report tables are not searched.

    Returns the unused folders left by earlier jobs. They may contain erased rows until removed.
    """
    user_ids = accounts.select(col("userid").cast("bigint")).dropna().distinct()
    by_source_id = _build_matcher(user_ids)
    by_user_key = _build_matcher(user_ids.select(star.user_id()))
    play_times = star.plays(warehouse.read(STAGING_EVENTS)).selectExpr(
        "userid", f"ts AS {TIMES.key}"
    )
    erased_times, retained_times = (
        by_source_id(play_times, how).drop("userid").distinct()
        for how in ("semi", "anti")
    )
    by_timestamp = _build_matcher(
        null_safe_join(erased_times, retained_times, [TIMES.key], "anti")
    )

    run_in_parallel(
        warehouse.spark,
        lambda: _erase_from_loads(warehouse, TIMES, by_timestamp),
        lambda: _erase_from_loads(warehouse, DATED_USERS, by_user_key),
        lambda: _erase_from_loads(warehouse, USERS, by_user_key),
        lambda: _erase_from_loads(warehouse, REJECTED_SONGPLAYS, by_user_key),
        lambda: _erase_from_fact(warehouse, by_user_key),
    )
    _erase_from_loads(warehouse, STAGING_EVENTS, by_source_id)
    return [path for table in ERASED_TABLES for path in warehouse.release(table)]


def _build_matcher(keys: DataFrame) -> _Matcher:
    lookup = broadcast_if_small(keys)
    return lambda df, how: null_safe_join(df, lookup, keys.columns, how)


def _erase_from_loads(warehouse: Warehouse, table: Table, matcher: _Matcher) -> None:
    """Rewrite the affected loads without the matching rows.

    Load names are preserved because the daily job uses them to track what the fact table contains.
    """
    affected = (
        matcher(warehouse.read_with_folders(table), "semi")
        .select(LOAD_COLUMN)
        .distinct()
    )
    for (load_name,) in affected.collect():
        warehouse.put(
            table, matcher(warehouse.read_load(table, load_name), "anti"), load_name
        )


def _erase_from_fact(warehouse: Warehouse, matcher: _Matcher) -> None:
    affected = matcher(warehouse.read_with_folders(SONGPLAYS), "semi")
    if days := set(map(str, distinct_dates(affected, "play_date"))):
        retained = matcher(warehouse.read_periods(SONGPLAYS, days), "anti")
        warehouse.restate(SONGPLAYS, retained, periods=days)


def count_rows_and_accounts(warehouse: Warehouse, label: str) -> DataFrame:
    """Return ``rows_<label>`` and ``accounts_<label>`` for staged events and derived tables."""
    account_cols = {
        STAGING_EVENTS: "userid",
        USERS: "user_id",
        TIMES: None,
        SONGPLAYS: "user_id",
    }
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias(f"rows_{label}"),
            (count_distinct(column) if column else lit(None)).alias(
                f"accounts_{label}"
            ),
        )
        for table, column in account_cols.items()
    )
