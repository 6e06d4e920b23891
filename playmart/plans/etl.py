"""Batch ETL that loads JSON files into staging and transforms them into the star schema.

A run has one step per table, and each step commits independently. Its commit record acts as a
durable checkpoint, so a restarted run skips completed steps.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.operators.joins import union_all
from playmart.operators.numbering import expand_copies, number_rows
from playmart.plans import staging, star
from playmart.session import run_in_parallel, running
from playmart.sources import json_files
from playmart.sources.json_records import SONG_FEED, Feed, event_feed
from playmart.sources.path_mapping import PathMapping
from playmart.warehouse import notes
from playmart.warehouse.inventory import row_counts
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    TOP_ARTIST_CREDITS,
    CORE_TABLES,
    DATED_USERS,
    REJECTED_SONGPLAYS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIMES,
    USERS,
    Table,
)

log = logging.getLogger(__name__)

StopCheck = Callable[[Table], bool]

# Writes one table's load and returns its commit metadata.
Step = Callable[[], dict]


class RunStopped(Exception):
    """Raised when a run is stopped on request. Call ``resume`` to finish it."""


@dataclass(frozen=True)
class Sources:
    """A run's input locations and the maximum bad records per load (``None`` for no limit)."""

    log_folder: str
    log_paths: PathMapping
    song_folder: str
    max_errors: int | None = 0

    def verify(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` if a folder is missing or the path mapping is invalid."""
        event_feed(self.log_paths)
        for folder in (self.log_folder, self.song_folder):
            if not notes.exists(spark, folder):
                raise ValueError(f"there is no folder {folder}")


@dataclass(frozen=True)
class Run:
    """One attempt at the run ``name``, which appends one load of that name to each table.

    Attributes:
        should_stop: Callback invoked before each commit; returning true stops the run instead.
    """

    warehouse: Warehouse
    name: str
    attempt: int = 1
    should_stop: StopCheck | None = None

    def load_staging(self, sources: Sources) -> None:
        def load_feed(feed: Feed, folder: str) -> dict:
            records = json_files.read_records(self.warehouse.spark.read, folder, feed)
            return staging.write_load(
                self.warehouse, feed, records, self.name, sources.max_errors
            )

        self._do_steps(
            {
                STAGING_EVENTS: partial(
                    load_feed, event_feed(sources.log_paths), sources.log_folder
                ),
                STAGING_SONGS: partial(load_feed, SONG_FEED, sources.song_folder),
            }
        )

    def transform(self) -> None:
        """Populate the star schema from all staged rows and record which loads were processed."""
        loads = [folder.load for folder in self.warehouse.folders(STAGING_EVENTS)]
        events = self.warehouse.read(
            STAGING_EVENTS, lambda folder: folder.load in loads
        )
        self.fill_star(events, self.warehouse.read(STAGING_SONGS), staged_loads=loads)

    def fill_star(self, events: DataFrame, song_records: DataFrame, **metadata) -> None:
        """Append to the four dimensions, then the fact table. Existing rows are left unchanged."""

        def write_users() -> dict:
            return self._write(
                USERS, self._remember(DATED_USERS, star.dated_users(events))
            )

        self._do_steps(
            {
                USERS: write_users,
                **self._catalog_steps(song_records),
                TIMES: lambda: self._write(TIMES, star.times(events)),
            }
        )
        self.fill_fact(events, **metadata)

    def fill_catalog(self, song_records: DataFrame) -> None:
        """Append only to the songs and artists dimensions, which are used to resolve plays."""
        self._do_steps(self._catalog_steps(song_records))

    def fill_fact(self, events: DataFrame, **metadata) -> None:
        """Append the plays in ``events`` to the fact table, adding ``metadata`` to the commit."""

        def write_plays() -> dict:
            has_multiple_loads = len(self.warehouse.folders(ARTISTS)) > 1
            return (
                write_fact(self.warehouse, events, self.name, has_multiple_loads)
                | metadata
            )

        self._do_steps({SONGPLAYS: write_plays})

    def report(self) -> DataFrame:
        """Return each step's table row count and the attempt that committed it, if any."""

        def summarize_step(step_no: int, table: Table) -> DataFrame:
            attempt = self.warehouse.receipts(table).note(self.name).get("attempt")
            return row_counts(self.warehouse, [table]).select(
                lit(step_no).alias("step_no"),
                "table_name",
                lit(attempt).cast("int").alias("committed_in_run"),
                "row_count",
            )

        return union_all(
            summarize_step(step_no, table)
            for step_no, table in enumerate(CORE_TABLES, 1)
        )

    def _catalog_steps(self, song_records: DataFrame) -> dict[Table, Step]:
        def write_artists() -> dict:
            top_credits = self._remember(
                TOP_ARTIST_CREDITS, star.extract_top_artist_credits(song_records)
            )
            return self._write(ARTISTS, star.artists_from_credits(top_credits))

        return {
            SONGS: lambda: self._write(SONGS, star.songs(song_records)),
            ARTISTS: write_artists,
        }

    def _remember(self, state_table: Table, df: DataFrame) -> DataFrame:
        self.warehouse.put(state_table, df, self.name)
        return self.warehouse.read_load(state_table, self.name)

    def _write(self, table: Table, df: DataFrame) -> dict:
        return self.warehouse.write(table, df, self.name)

    def _do_steps(self, steps: Mapping[Table, Step]) -> None:
        """Run the pending steps in parallel and commit them in order.

        After a stop or a failure, the output of uncommitted steps is discarded.
        """
        pending = [
            table
            for table in steps
            if not self.warehouse.is_committed(table, self.name)
        ]
        try:
            with running(
                self.warehouse.spark, *(steps[table] for table in pending)
            ) as futures:
                for table, future in zip(pending, futures):
                    self._commit(table, future.result())
        finally:
            for table in pending:
                self.warehouse.discard(table, self.name)

    def _commit(self, table: Table, metadata: dict) -> None:
        if self.should_stop and self.should_stop(table):
            raise RunStopped(f"{self.name} stopped before committing {table.name}")
        self.warehouse.commit(table, self.name, attempt=self.attempt, **metadata)
        log.info("%s committed %d rows to %s", self.name, metadata["rows"], table.name)


def next_songplay_id(warehouse: Warehouse) -> int:
    """Return the next unassigned id from the commit metadata, avoiding a fact table scan."""
    return warehouse.fact(SONGPLAYS, "next_id")


def write_fact(
    warehouse: Warehouse,
    events: DataFrame,
    load_name: str,
    catalog_has_duplicates: bool = False,
) -> dict:
    """Resolve plays against the stored artists and songs, and write them with the next free ids.

    Rows that violate a not-null constraint go to ``REJECTED_SONGPLAYS``. Returns the metadata
    needed to commit the load.

    If several runs have appended the catalog, join fan-out is quadratic in the number of runs.
    ``catalog_has_duplicates`` writes the same rows, but expands duplicates after all shuffles.
    """
    catalog, count_col = (warehouse.read(ARTISTS), warehouse.read(SONGS)), None
    if catalog_has_duplicates:
        count_col = "copies"
        candidates = star.counted_fact_candidates(events, *catalog, count_col)
    else:
        candidates = star.fact_candidates(events, *catalog)
    first_id = next_songplay_id(warehouse)
    accepted, rejected, next_id = number_rows(
        candidates, SONGPLAYS.key, first_id, star.is_complete_fact(), count_col
    )
    rejected = expand_copies(rejected, count_col) if count_col else rejected
    metadata, rejected_metadata = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.write(
            SONGPLAYS, accepted, load_name, next_id - first_id, count_col
        ),
        lambda: warehouse.put(
            REJECTED_SONGPLAYS, rejected.hint("rebalance"), load_name
        ),
    )
    return {**metadata, "next_id": next_id, "refused_rows": rejected_metadata["rows"]}


def run_log(warehouse: Warehouse) -> notes.Journal:
    """Return the log of run attempts. It persists across resets, so run names are never reused."""
    return notes.Journal(warehouse.spark, f"{warehouse.location}/_runs")


def start_run(
    warehouse: Warehouse, reset: bool = False, should_stop: StopCheck | None = None
) -> Run:
    name = f"run-{len(set(run_log(warehouse).names())) + 1}"
    return _begin_run(Run(warehouse, name, 1, should_stop), reset)


def _begin_run(run: Run, reset: bool) -> Run:
    attempts = run_log(run.warehouse)
    if reset:
        attempts.add(run.name, attempt=run.attempt, reset_due=True)
        run.warehouse.reset()
    attempts.add(run.name, attempt=run.attempt, reset_due=False)
    return run


def _complete_run(run: Run, sources: Sources) -> Run:
    run.load_staging(sources)
    run.transform()
    return run


def reload(
    warehouse: Warehouse, sources: Sources, should_stop: StopCheck | None = None
) -> Run:
    """Reset the seven tables and reload them from ``sources``.

    Sources are validated first, so a mistyped path does not trigger a reset.
    """
    sources.verify(warehouse.spark)
    return _complete_run(
        start_run(warehouse, reset=True, should_stop=should_stop), sources
    )


def append(
    warehouse: Warehouse, sources: Sources, should_stop: StopCheck | None = None
) -> Run:
    """Add ``sources`` to staging, then transform all staged rows and append the results.

    As with plain inserts, this duplicates dimension rows and fans out plays in an already
    populated warehouse. Use ``playmart.plans.incremental`` to add deliveries without duplication.
    """
    return _complete_run(start_run(warehouse, should_stop=should_stop), sources)


def resume(
    warehouse: Warehouse, sources: Sources, should_stop: StopCheck | None = None
) -> Run:
    """Execute the latest run's uncommitted steps. A completed run is left unchanged."""
    attempts = run_log(warehouse)
    run_names = attempts.names()
    if not run_names:
        raise ValueError(f"no run to resume in {warehouse.location}")
    run = Run(warehouse, run_names[-1], attempts.latest("attempt") + 1, should_stop)
    return _complete_run(_begin_run(run, attempts.latest("reset_due")), sources)
