"""Enforce unique, non-null dimension keys so that joins no longer duplicate plays.

The star schema transformations retain tied and conflicting rows. Run this repair after a failed
audit. Later merges apply the same transformations, so rerun the repair after each merge.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
)

from playmart.operators.joins import null_safe_join, alias_columns, union_all
from playmart.operators.ranking import top_k
from playmart.plans import incremental, star
from playmart.session import run_in_parallel, scratch_table
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    DATE,
    DATED_USERS,
    SONGS,
    STRING,
    USERS,
    Table,
    schema,
)

QUARANTINE = Table(
    "quarantined_dimension_rows",
    schema(
        table_name=STRING,
        key_value=STRING,
        first_delivery=DATE,
        outcome=STRING,
        **{
            field.name: field.dataType
            for table in (USERS, SONGS, ARTISTS)
            for field in table.schema
            if field.name != table.key
        },
    ),
)


def repair_keys(
    warehouse: Warehouse, events: DataFrame, song_records: DataFrame
) -> DataFrame:
    """Deduplicate users, songs and artists by key and write rejected rows to ``QUARANTINE``.

    ``events`` and ``song_records`` must cover all deliveries to date. For each key, the row with
    the latest ``first_delivery`` is kept, as it is the most recent correction. Ties are broken by
    the table's columns in ascending order, nulls last. Returns all rows in the quarantine schema,
    with an outcome of ``kept``, ``superseded`` or ``null_key``.
    """
    user_snapshots = star.extract_user_snapshots(events, "delivery_date")
    artist_credits = star.extract_artist_credits(song_records, "delivery_date").dropna(
        subset="duration"
    )
    dated_dimensions = {
        USERS: _with_first_delivery(USERS, user_snapshots, star.dated_users(events)),
        SONGS: incremental.deduplicate_songs(song_records),
        ARTISTS: _with_first_delivery(
            ARTISTS, artist_credits, star.extract_top_artist_credits(song_records)
        ),
    }
    labeled_dfs = run_in_parallel(
        warehouse.spark,
        *(partial(_with_repair_outcome, *item) for item in dated_dimensions.items()),
    )
    report = union_all(
        df.withColumnRenamed(table.key, "key_value").withColumn(
            "table_name", lit(table.name)
        )
        for table, df in zip(dated_dimensions, labeled_dfs)
    ).select(QUARANTINE.columns)

    warehouse.restate(QUARANTINE, report.filter("outcome != 'kept'"))
    if warehouse.is_behind(USERS):
        incremental.write_users(warehouse, warehouse.read(DATED_USERS))
    write_tasks = (
        partial(_write_repaired_table, warehouse, table, df)
        for table, df in zip(dated_dimensions, labeled_dfs)
    )
    run_in_parallel(warehouse.spark, *write_tasks)
    return report


def _with_first_delivery(
    table: Table, staged_df: DataFrame, selected_df: DataFrame
) -> DataFrame:
    """Return each row of ``table`` with the earliest delivery date of its staged source rows."""
    matched_df = null_safe_join(
        staged_df, selected_df, selected_df.columns, "left_semi"
    )
    return matched_df.groupBy(table.columns).agg(
        F.min("delivery_date").alias("first_delivery")
    )


def _with_repair_outcome(table: Table, dated: DataFrame) -> DataFrame:
    newest_first = [desc("first_delivery"), *map(asc_nulls_last, table.columns)]
    latest_df = top_k(dated, [table.key], newest_first, 1).drop("first_delivery")
    outcome = (
        when(col(table.key).isNull(), "null_key")
        .when(col("position") == 1, "kept")
        .otherwise("superseded")
    )
    joined_df = null_safe_join(dated, latest_df, table.columns, "left")
    return scratch_table(
        joined_df.select(*dated.columns, *alias_columns(outcome=outcome))
    )


def _write_repaired_table(
    warehouse: Warehouse, table: Table, labeled_df: DataFrame
) -> None:
    warehouse.restate(table, labeled_df.filter("outcome = 'kept'"))
    row_count, key_count = (
        warehouse.read(table).agg(count("*"), count_distinct(table.key)).first()
    )
    if row_count != key_count:
        raise RuntimeError(
            f"after the repair, {table.name} has {row_count} rows for {key_count} keys"
        )
