"""Parquet table storage with atomic commits, so any job can be interrupted and rerun.

Each write belongs to a named load and goes to new folders::

    <location>/users/generation-1/load=run-1.5f0c2a9e41d7/
    <location>/songplays/generation-1/play_date=2018-11-22/load=run-1.b83d07c6e215/

A write becomes visible only when its commit record (receipt) is added to the table's ``_loads``
folder. The latest record lists all active folders, so readers never see an interrupted write or
a partially restated table. Each table supports one writer at a time.

Files are immutable, and a job deletes only the files it wrote. Other files orphaned by a reset
or restatement are left for the storage retention job: see ``unused_paths``.
"""

import math
import re
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    substring_index,
    xxhash64,
)

from playmart.operators.numbering import expand_copies
from playmart.session import run_in_parallel, new_scratch_folder
from playmart.warehouse import notes
from playmart.warehouse.tables import BIGINT, CORE_TABLES, DATE, STRING, Table

LOAD_COLUMN = "load"
EVERYTHING = "everything"

COMPRESSION = "zstd"

# Each task sorts its rows by partition value before writing; this many rows fit in memory.
ROWS_PER_TASK = 1_000_000

# Metadata carried forward on every commit, so only the latest commit record needs to be read.
PERSISTENT_METADATA = {
    "next_id": 0,
    "deliveries": [],
    "staged_loads": [],
    "is_ahead": False,
}

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionFolder(NamedTuple):
    """The output folder of one write to one partition. ``period`` is an ISO date or ``None``."""

    load: str
    write_id: str
    period: str | None = None

    @property
    def name(self) -> str:
        return f"{self.load}.{self.write_id}"

    def within(self, table: Table) -> str:
        partition_prefix = (
            f"{table.partitioned_by.name}={self.period}/"
            if table.partitioned_by
            else ""
        )
        return f"{partition_prefix}{LOAD_COLUMN}={self.name}"


def partition_and_sort(
    table: Table, rows: DataFrame, expected_rows: int = 0
) -> DataFrame:
    """Partition and sort ``rows`` to match the file layout of ``table``."""
    if partition_spec := table.partitioned_by:
        dated_df = rows.withColumn(partition_spec.name, partition_spec.of_row())
        if table.key:
            # Each file covers a time range; including the key splits up skewed timestamps.
            range_columns = partition_spec.column, table.key
            if expected_rows <= ROWS_PER_TASK:
                return dated_df.repartitionByRange(*range_columns)
            parallelism = rows.sparkSession.sparkContext.defaultParallelism
            num_partitions = max(parallelism, math.ceil(expected_rows / ROWS_PER_TASK))
            # Rows compress better sorted by time than in join output order.
            partitioned_df = dated_df.repartitionByRange(num_partitions, *range_columns)
            return partitioned_df.sortWithinPartitions(partition_spec.column)
        # Unlike repartition, rebalance splits a skewed partition across several files.
        return dated_df.hint("rebalance", partition_spec.name)
    if table.sorted_by:
        # Salt with a row hash so that a skewed key can span consecutive files.
        partitioned_df = rows.repartitionByRange(
            table.sorted_by, xxhash64(*table.columns)
        )
        return partitioned_df.sortWithinPartitions(table.sorted_by)
    if table.spread_evenly:
        return rows.hint("rebalance")
    return rows


def _write_files(
    table: Table, rows: DataFrame, root: str, folder: PartitionFolder
) -> tuple[int, list]:
    """Write ``rows`` in one pass and return the row count and the partition values written."""
    observation = Observation()
    row_count = F.count("*").alias("rows")
    if not table.partitioned_by:
        path = f"{root}/{folder.within(table)}"
        rows.observe(observation, row_count).write.parquet(
            path, compression=COMPRESSION
        )
        return observation.get["rows"], [None]

    partition_col = table.partitioned_by.name
    periods = collect_set(
        coalesce(col(partition_col).cast("string"), lit(_NULL_PARTITION))
    )
    (
        rows.observe(observation, row_count, periods.alias("periods"))
        .withColumn(LOAD_COLUMN, lit(folder.name))
        .write.parquet(
            root,
            mode="append",
            partitionBy=[partition_col, LOAD_COLUMN],
            compression=COMPRESSION,
        )
    )
    return observation.get["rows"], sorted(observation.get["periods"])


class Warehouse:
    """A collection of tables stored under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        if not location.strip("/"):
            raise ValueError("a warehouse needs a folder of its own")
        self.spark = spark
        self.location = location.rstrip("/")
        self._lock = threading.Lock()
        # Folders written by this instance, which are the only ones it may delete.
        self._uncommitted: dict[tuple[str, str], list[str]] = {}
        self._committed: dict[str, list[str]] = defaultdict(list)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open a warehouse, raising if it is missing so a mistyped path is not read as empty."""
        warehouse = cls(spark, location)
        if not any(map(warehouse.exists, CORE_TABLES)):
            raise ValueError(f"there is no warehouse in {location}")
        return warehouse

    def _generations(self, table: Table) -> notes.Journal:
        """Return the generation log of ``table``: one entry for its creation and one per reset."""
        return notes.Journal(self.spark, f"{self.location}/_tables/{table.owner}")

    def path(self, table: Table) -> str:
        """Return the path of the table's current generation."""
        generation = f"{table.owner}/generation-{len(self._generations(table))}"
        return f"{self.location}/{generation}{table.name.removeprefix(table.owner)}"

    def exists(self, table: Table) -> bool:
        return len(self._generations(table)) > 0

    def claim(self, table: Table) -> None:
        """Register the folder of ``table`` as managed by this warehouse before writing to it.

        Raises:
            ValueError: The folder exists but is not managed by this warehouse.
        """
        folder = f"{self.location}/{table.owner}"
        with self._lock:
            if self.exists(table):
                return
            if notes.exists(self.spark, folder):
                raise ValueError(
                    f"{folder} exists, but is not a table of this warehouse"
                )
            self._generations(table).add("created")

    def create(self, tables: Sequence[Table] = CORE_TABLES) -> None:
        """Create any missing ``tables`` as empty tables with their declared schemas."""
        for table in tables:
            self.claim(table)
        writes = (
            partial(self._no_rows(table).write.parquet, self.path(table), mode="ignore")
            for table in tables
        )
        run_in_parallel(self.spark, *writes)

    def reset(self, tables: Sequence[Table] = CORE_TABLES) -> None:
        """Drop and recreate ``tables``, resetting their data, commit logs and checkpoints."""
        for table in filter(self.exists, tables):
            self._generations(table).add("reset")
            self._remove(self._committed.pop(table.owner, ()))
        self.create(tables)

    def _no_rows(self, table: Table) -> DataFrame:
        return self.spark.range(0).select().to(table.schema)

    def receipts(self, table: Table) -> notes.Journal:
        return notes.Journal(self.spark, f"{self.path(table)}/_loads")

    def fact(self, table: Table, key: str):
        """Return the current value of a ``PERSISTENT_METADATA`` key for ``table``."""
        return self.receipts(table).latest(key, PERSISTENT_METADATA[key])

    def is_behind(self, table: Table) -> bool:
        """Return whether streaming updates have made the table's live copy newer than the table."""
        return table.live_copy is not None and self.fact(table.live_copy, "is_ahead")

    def is_committed(self, table: Table, load: str) -> bool:
        return load in self.receipts(table)

    def next_load(self, table: Table, prefix: str) -> str:
        """Return the next unused load name, which stays the same until the next commit."""
        return f"{prefix}-{len(self.receipts(table)) + 1}"

    def folders(self, table: Table) -> list[PartitionFolder]:
        """Return the committed folders of ``table`` that no later load has replaced."""
        return [
            PartitionFolder(*fields)
            for fields in self.receipts(table).latest("folders", [])
        ]

    def unused_paths(self, table: Table) -> list[str]:
        """Return orphaned folders: those dropped, replaced or left behind by a failed job.

        In-progress writes also look orphaned, so call this only when the table has no writer.
        """
        old_generations = (
            range(1, len(self._generations(table))) if table.name == table.owner else ()
        )
        root = self.path(table)
        folder_glob = PartitionFolder("*", "*", "*").within(table)
        existing_paths = notes.glob_relative_paths(self.spark, root, folder_glob)
        active_paths = {folder.within(table) for folder in self.folders(table)}
        return [
            *(
                f"{self.location}/{table.name}/generation-{generation}"
                for generation in old_generations
            ),
            *(f"{root}/{path}" for path in existing_paths if path not in active_paths),
        ]

    def read(
        self,
        table: Table,
        folder_filter: Callable[[PartitionFolder], bool] | None = None,
    ) -> DataFrame:
        """Read the committed rows of ``table``, or an empty DataFrame if it was never written.

        Folders rejected by ``folder_filter`` are pruned before file listing.
        """
        if self.is_behind(table):
            return self.read(table.live_copy, folder_filter).selectExpr(*table.columns)
        rows = self.read_with_folders(table, folder_filter).selectExpr(*table.columns)
        return table.settle(rows) if table.settle else rows

    def read_load(self, table: Table, load: str) -> DataFrame:
        """Read the rows written by a single load."""
        rows = self.read_with_folders(table, lambda folder: folder.load == load)
        return rows.selectExpr(*table.columns)

    def read_periods(self, table: Table, periods: Collection[str]) -> DataFrame:
        return self.read(table, lambda folder: folder.period in periods)

    def read_with_folders(
        self,
        table: Table,
        folder_filter: Callable[[PartitionFolder], bool] | None = None,
    ) -> DataFrame:
        """Read the committed rows as stored, including the partition and ``load`` columns."""
        partition_columns = (
            {table.partitioned_by.name: DATE} if table.partitioned_by else {}
        )
        physical_table = table.with_columns(**partition_columns, load=STRING)
        root = self.path(table)
        paths = [
            f"{root}/{folder.within(table)}"
            for folder in filter(folder_filter, self.folders(table))
        ]
        if not paths:
            return self._no_rows(physical_table)
        rows = (
            self.spark.read.schema(physical_table.schema)
            .option("basePath", root)
            .parquet(*paths)
        )
        return rows.withColumn(LOAD_COLUMN, substring_index(LOAD_COLUMN, ".", 1))

    def register_views(self, tables: Sequence[Table] = CORE_TABLES) -> None:
        """Register ``tables`` as temporary views that support partition pruning."""
        for table in tables:
            rows = (
                self.read_with_folders(table)
                if table.partitioned_by
                else self.read(table)
            )
            rows.drop(LOAD_COLUMN).createOrReplaceTempView(table.name)

    def write(
        self,
        table: Table,
        rows: DataFrame,
        load: str,
        expected_rows: int = 0,
        copies_col: str | None = None,
    ) -> dict:
        """Write a load's data files, leaving them pending until ``commit`` or ``discard``.

        Columns are matched by name. Returns the metadata for the load's commit record.

        Args:
            expected_rows: Output row count, if known, used to size the write tasks.
            copies_col: Column holding each row's number of copies, which get consecutive keys.
        """
        if not re.fullmatch(r"[\w-]+", load, re.ASCII):
            raise ValueError(
                f"a load name holds only letters, digits, '_' and '-': {load!r}"
            )
        self.claim(table)
        root = self.path(table)
        folder = PartitionFolder(load, uuid.uuid4().hex[-12:])
        input_table = (
            table.with_columns(**{copies_col: BIGINT}) if copies_col else table
        )
        typed_df = rows.selectExpr(*input_table.columns).to(input_table.schema)
        output_df = partition_and_sort(table, typed_df, expected_rows)
        if copies_col:
            output_df = expand_copies(output_df, copies_col, table.key)
        row_count, periods = _write_files(table, output_df, root, folder)
        self._uncommitted[table.name, load] = [
            f"{root}/{folder._replace(period=period).within(table)}"
            for period in periods
        ]
        return {"rows": row_count, "periods": periods, "write_id": folder.write_id}

    def commit(self, table: Table, load: str, **metadata) -> None:
        """Make a load visible, recording the ``metadata`` from ``write`` and any extra keys."""
        replaced_periods = metadata.get("replaces", ())
        new_folders = [
            PartitionFolder(load, metadata["write_id"], period)
            for period in metadata["periods"]
        ]
        with self._lock:
            # Past this point the commit record may exist even if the call fails, so keep the files.
            self._committed[table.owner] += self._uncommitted.pop(
                (table.name, load), ()
            )
            commit_log = self.receipts(table)
            state = commit_log.latest_facts(folders=[], **PERSISTENT_METADATA)
            previous = (
                []
                if replaced_periods == EVERYTHING
                else starmap(PartitionFolder, state["folders"])
            )
            retained = [
                folder
                for folder in previous
                if folder.load != load and folder.period not in replaced_periods
            ]
            commit_log.add(
                load, **state | metadata | {"folders": retained + new_folders}
            )

    def discard(self, table: Table, load: str) -> None:
        """Delete the uncommitted folders that this instance wrote for ``load``."""
        self._remove(self._uncommitted.pop((table.name, load), ()))

    def release(self, table: Table) -> list[str]:
        """Delete replaced folders written by this instance; return the remaining orphaned paths."""
        orphaned_paths = self.unused_paths(table)
        self._remove(
            [path for path in self._committed[table.owner] if path in orphaned_paths]
        )
        return self.unused_paths(table)

    def _remove(self, owned_paths: Sequence[str]) -> None:
        for path in owned_paths:
            file_system, hadoop_path = notes.resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)

    def put(self, table: Table, rows: DataFrame, load: str, **metadata) -> dict:
        """Write and commit a load, replacing any with the same name; return its commit record."""
        commit_record = {**self.write(table, rows, load), **metadata}
        self.commit(table, load, **commit_record)
        return commit_record

    def append(
        self, table: Table, rows: DataFrame, load: str | None = None, **metadata
    ) -> dict:
        """Append ``rows`` and return the commit record. Idempotent for a given load name."""
        load = load or self.next_load(table, "append")
        return self.receipts(table).note(load) or self.put(
            table, rows, load, **metadata
        )

    def restate(
        self,
        table: Table,
        rows: DataFrame,
        load: str | None = None,
        periods: Collection[str] | None = None,
        **metadata,
    ) -> dict:
        """Replace the partitions in ``periods`` (default: the whole table) with ``rows``.

        ``rows`` may be derived from the same table, because existing files are not modified.
        """
        replaced_periods = EVERYTHING if periods is None else sorted(periods)
        load = load or self.next_load(table, "restate")
        return self.append(table, rows, load, replaces=replaced_periods, **metadata)

    def compact(self, table: Table, max_folders: int = 1) -> list[str]:
        """Compact each partition with more than ``max_folders`` folders into a single folder.

        Each load of late-arriving rows adds a small folder to a partition, which slows reads.
        Compaction does not change query results. Returns the partition values rewritten.
        """
        folder_counts = Counter(folder.period for folder in self.folders(table))
        periods = sorted(
            period for period, count in folder_counts.items() if count > max_folders
        )
        if periods:
            self.restate(table, self.read_periods(table, periods), periods=periods)
        return periods

    def expire(self, table: Table, before: str) -> None:
        """Drop partitions that start before the ISO date ``before``, without rewriting files."""
        periods = sorted({folder.period for folder in self.folders(table)})
        if expired := [period for period in periods if period < before]:
            self.commit(
                table, self.next_load(table, "expire"), periods=[], replaces=expired
            )


def write_and_read_back(table: Table, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to ``table`` in a scratch warehouse and read them back."""
    warehouse = Warehouse.scratch(rows.sparkSession)
    warehouse.append(table, rows)
    return warehouse.read(table)
