"""Backfill the fact table when song metadata arrives after the plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, to_date

from playmart.operators.calendar import distinct_dates
from playmart.operators.dimensions import broadcast_if_small
from playmart.operators.joins import null_safe_join, union_all
from playmart.operators.numbering import NumberedRows, number_rows, repeat_rows
from playmart.operators.ordered import with_running_totals
from playmart.plans import etl, incremental, star
from playmart.session import run_in_parallel, materialize, scratch_table
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import ARTISTS, FACT_COLUMNS, SONGPLAYS, SONGS

IDS_PER_BLOCK = 1_000_000


def backfill(
    warehouse: Warehouse, events: DataFrame, song_records: DataFrame
) -> DataFrame:
    """Merge new ``song_records`` and reconcile the fact table with the updated catalog.

    ``events`` must be the deliveries already applied to the fact table. Only plays that reference
    a changed artist or a new song are reprocessed, and only partitions with deletes are rewritten.
    Retained rows keep their ids, and ids are never reused. The fact table is diffed against its
    target and updated in one commit, and the catalog is merged last, so an interrupted backfill
    is safe to rerun.

    Returns each distinct fact row whose count changed, with ``rows_before`` and ``rows_after``.
    """
    artists, new_songs = run_in_parallel(
        warehouse.spark,
        lambda: scratch_table(
            star.artists_from_credits(
                incremental.preview_top_credits(warehouse, song_records)
            )
        ),
        lambda: scratch_table(
            incremental.find_new_songs(warehouse, song_records).select(SONGS.columns)
        ),
    )
    changed_names = scratch_table(
        _find_changed_artist_names(warehouse.read(ARTISTS), artists)
    )
    play_keys = broadcast_if_small(
        _find_affected_play_keys(events, changed_names, new_songs)
    )

    songs = warehouse.read(SONGS).unionByName(new_songs)
    affected_events = events.join(play_keys, ["userid", "ts"], "left_semi")
    target = star.songplays(affected_events, artists, songs)
    fact_keys = play_keys.select(star.user_id(), col("ts").alias("songplay_timestamp"))
    existing = warehouse.read(SONGPLAYS).join(fact_keys, fact_keys.columns, "left_semi")

    changes = reconcile_fact(warehouse, materialize(existing), target)
    incremental.merge_catalog(warehouse, song_records)
    return changes


def reconcile_fact(
    warehouse: Warehouse, existing: DataFrame, target: DataFrame
) -> DataFrame:
    """Insert and delete fact rows so the ``existing`` subset matches ``target``, ignoring ids."""
    changes = materialize(count_differences(existing, target))
    deletes, inserts = run_in_parallel(
        warehouse.spark,
        lambda: scratch_table(_find_rows_to_delete(existing, changes)),
        lambda: _build_rows_to_insert(changes, etl.next_songplay_id(warehouse)),
    )
    days = {str(day) for day in distinct_dates(deletes, "play_date")}
    retained = warehouse.read_periods(SONGPLAYS, days).join(
        deletes, SONGPLAYS.key, "left_anti"
    )
    corrected = retained.unionByName(inserts.rows)
    warehouse.restate(SONGPLAYS, corrected, periods=days, next_id=inserts.next_number)
    return changes


def count_differences(existing: DataFrame, target: DataFrame) -> DataFrame:
    """Return the fact rows whose counts differ between ``existing`` and ``target``."""
    is_stored = col(SONGPLAYS.key).isNotNull()
    return (
        union_all([existing, target])
        .groupBy(*FACT_COLUMNS)
        .agg(
            count_if(is_stored).alias("rows_before"),
            count_if(~is_stored).alias("rows_after"),
        )
        .filter(col("rows_before") != col("rows_after"))
    )


def _find_changed_artist_names(
    old_artists: DataFrame, new_artists: DataFrame
) -> DataFrame:
    """Return each ``artist`` name that now maps to different ids or a different row count."""
    deltas = union_all(
        df.select(col("name").alias("artist"), "artist_id", lit(sign).alias("sign"))
        for df, sign in ((old_artists, -1), (new_artists, 1))
    )
    net_changes = deltas.groupBy("artist", "artist_id").agg(
        F.sum("sign").alias("balance")
    )
    return net_changes.filter("balance != 0").select("artist").distinct()


def _find_affected_play_keys(
    events: DataFrame, changed_names: DataFrame, new_songs: DataFrame
) -> DataFrame:
    """Return ``(userid, ts)`` for the plays whose catalog matches may change.

    These are the only columns that link a fact row back to its source event.
    """
    song_keys = new_songs.selectExpr(
        "title AS song", "duration AS length", "true AS song_added"
    )
    flagged = star.plays(events, "userid", "ts").join(
        broadcast_if_small(changed_names.withColumn("artist_changed", lit(True))),
        "artist",
        "left",
    )
    return (
        null_safe_join(
            flagged,
            broadcast_if_small(song_keys.distinct()),
            ["song", "length"],
            "left",
        )
        .filter("artist_changed OR song_added")
        .select("userid", "ts")
        .distinct()
    )


def _find_rows_to_delete(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the id and date of each row to delete. Among duplicates, the lowest ids are kept."""
    decreases = changes.filter(col("rows_after") < col("rows_before"))
    numbered = with_running_totals(
        materialize(null_safe_join(existing, decreases, FACT_COLUMNS)),
        FACT_COLUMNS,
        floor(col(SONGPLAYS.key) / IDS_PER_BLOCK),
        [SONGPLAYS.key],
        copy_no=lit(1),
    )
    excess_rows = numbered.filter(col("copy_no") > col("rows_after"))
    return excess_rows.select(
        SONGPLAYS.key, to_date("songplay_timestamp").alias("play_date")
    )


def _build_rows_to_insert(changes: DataFrame, first_id: int) -> NumberedRows:
    inserts = repeat_rows(changes, col("rows_after") - col("rows_before"), "copy_no")
    return number_rows(inserts.select(*FACT_COLUMNS), SONGPLAYS.key, first_id)
