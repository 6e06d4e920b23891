from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, md5, to_date, when

from playmart.plans import staging
from playmart.session import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    new_scratch_folder,
    settings,
    ensure_shared_folder,
)
from playmart.sources.archive import Archive
from playmart.warehouse import inventory, notes, queries
from playmart.warehouse.notes import Journal
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    BIGINT,
    CORE_TABLES,
    DATE,
    STRING,
    TimePartitioning,
    Table,
    schema,
)
from tests.support import (
    Crash,
    to_multiset,
    connect_duckdb,
    crash_on,
    day,
    expected,
    make_df,
    holds,
    write_file,
)

NUMBERS = Table("numbers", schema(id=BIGINT))
BY_DAY = Table(
    "by_day",
    schema(id=BIGINT, day=DATE),
    partitioned_by=TimePartitioning("on", "day", to_date),
)
DAYS = [day("2018-11-01"), day("2018-11-02"), day("2018-11-03"), None]
SMALL_FILES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def read_first_column_by_file(warehouse, table) -> list[list]:
    paths = sorted(Path(warehouse.path(table)).rglob("*.parquet"))
    return [pq.ParquetFile(path).read().column(0).to_pylist() for path in paths]


def test_unwritten_table_reads_as_empty(warehouse):
    df = warehouse.read(BY_DAY)
    assert (df.schema, df.count()) == (BY_DAY.schema, 0)


def test_append_is_idempotent_only_for_named_loads(spark, warehouse):
    for load_name in ("first", "first", None, None):
        warehouse.append(NUMBERS, spark.range(1), load_name)
    assert warehouse.read(NUMBERS).count() == 3


def test_uncommitted_load_is_invisible_and_replaced_on_retry(spark, warehouse):
    warehouse.write(NUMBERS, spark.range(5), "load")
    assert warehouse.read(NUMBERS).isEmpty()
    warehouse.append(NUMBERS, spark.range(2), "load")
    assert holds(warehouse.read(NUMBERS), (0,), (1,))


def test_journal_preserves_order_and_distinguishes_similar_names(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "odd [name] {1,2}"))
    names = [f"batch-{n}" for n in range(12, 0, -1)]
    for name in names:
        journal.add(name, said=name)
    assert (journal.names(), journal.latest("said")) == (names, "batch-1")
    assert journal.note("batch-2") == {"said": "batch-2"} and "2" not in journal


def test_metadata_lookup_reads_one_commit_regardless_of_history(warehouse, monkeypatch):
    warehouse.commit(NUMBERS, "first", periods=[], next_id=7)
    for i in range(20):
        warehouse.commit(NUMBERS, f"later-{i}", periods=[])
    read_spy = Mock(wraps=notes.read_note)
    monkeypatch.setattr(notes, "read_note", read_spy)
    warehouse.commit(NUMBERS, "last", periods=[])
    assert (
        warehouse.fact(NUMBERS, "next_id"),
        warehouse.fact(NUMBERS, "deliveries"),
    ) == (7, [])
    assert read_spy.call_count == 3


def test_concurrent_commits_from_one_job_are_all_visible(spark, warehouse):
    metadata_by_load = {
        load_name: warehouse.write(NUMBERS, spark.range(1), load_name)
        for load_name in "abcd"
    }
    commits = (
        partial(warehouse.commit, NUMBERS, load_name, **metadata)
        for load_name, metadata in metadata_by_load.items()
    )
    run_in_parallel(spark, *commits)
    assert warehouse.read(NUMBERS).count() == 4


def test_rejects_path_traversal_in_load_name(spark, warehouse):
    with pytest.raises(ValueError, match="load name"):
        warehouse.append(NUMBERS, spark.range(1), "x/../../elsewhere")


def test_create_keeps_rows_and_reset_drops_only_the_named_tables(spark, warehouse):
    other_table = Table("other", NUMBERS.schema)
    for table in (NUMBERS, other_table):
        warehouse.append(table, spark.range(3), "load")
    warehouse.create([NUMBERS, BY_DAY])
    assert warehouse.exists(BY_DAY) and warehouse.read(NUMBERS).count() == 3

    for _ in range(2):
        warehouse.reset([NUMBERS])
        assert read_first_column_by_file(warehouse, NUMBERS) == [[]]
        assert not list(Path(warehouse.location, NUMBERS.name).rglob("load=*"))
    assert warehouse.read(other_table).count() == 3
    warehouse.append(NUMBERS, spark.range(1), "load")
    assert holds(warehouse.read(NUMBERS), (0,))


def test_reset_leaves_empty_tables_with_declared_schemas(
    spark, warehouse, small_archive
):
    staging.load_archive(warehouse, Archive(spark, small_archive))
    warehouse.reset()
    expected_columns = [
        (table.name, position, field.name, field.dataType.simpleString(), 0)
        for table in CORE_TABLES
        for position, field in enumerate(table.schema, 1)
    ]
    assert holds(inventory.describe_columns(warehouse, CORE_TABLES), *expected_columns)


def test_create_preserves_existing_staging_data(spark, warehouse, odd_archive):
    staging.load_archive(warehouse, Archive(spark, odd_archive))
    warehouse.create()
    staging_counts = connect_duckdb(odd_archive).sql(
        "SELECT 'staging_events', count(*) FROM log_events "
        "UNION ALL SELECT 'staging_songs', count(*) FROM song_records"
    )
    columns_df = inventory.describe_columns(warehouse, CORE_TABLES)
    actual_counts = dict(to_multiset(columns_df, "table_name", "row_count").keys())
    assert actual_counts == {table.name: 0 for table in CORE_TABLES} | dict(
        staging_counts.fetchall()
    )


def test_sorted_tables_are_sorted_across_files_despite_key_skew(spark, warehouse):
    table = Table("sorted", schema(key=STRING, id=BIGINT), sorted_by="key")
    key = when(col("id") % 2 == 0, "8").otherwise(md5(col("id").cast("string")))
    with settings(spark, SMALL_FILES):
        warehouse.append(table, spark.range(4000).withColumn("key", key))
    keys_by_file = read_first_column_by_file(warehouse, table)
    keys = [key for file_keys in keys_by_file for key in file_keys]
    assert keys == sorted(keys) and len(keys) == 4000
    assert max(map(len, keys_by_file)) < 1000


def test_evenly_distributed_tables_ignore_input_partitioning(spark, warehouse):
    table = Table("even", NUMBERS.schema, spread_evenly=True)
    with settings(spark, SMALL_FILES):
        warehouse.append(table, spark.range(800, numPartitions=1))
    assert [len(ids) for ids in read_first_column_by_file(warehouse, table)] == [
        100
    ] * 8


def test_layout_report_shows_disjoint_key_ranges(spark, medium_archive):
    with settings(spark, SMALL_FILES):
        files = (
            queries.sorted_song_files(spark, medium_archive)
            .orderBy("file_no")
            .collect()
        )
    bounds = [key for file in files for key in (file.first_key, file.last_key)]
    assert len(files) == 8 and bounds == sorted(bounds)
    assert (
        sum(file.row_count for file in files)
        == expected(medium_archive, "songs").num_rows
    )


def test_layout_report_shows_evenly_sized_staging_files(spark, medium_archive):
    with settings(spark, SMALL_FILES):
        files = queries.even_staging_files(spark, medium_archive).collect()
    row_counts = [file.row_count for file in files]
    assert len(row_counts) == 8 and max(row_counts) - min(row_counts) <= 1
    assert sum(row_counts) == Archive(spark, medium_archive).song_records.count()


def create_days_df(spark, days=DAYS):
    return make_df(spark, "id long, day date", enumerate(days))


def test_overwrite_replaces_or_clears_only_specified_partitions(spark, warehouse):
    write_id = warehouse.append(BY_DAY, create_days_df(spark), "first")["write_id"]
    updated_df = (
        warehouse.read(BY_DAY).filter("id = 0").withColumn("id", col("id") + 10)
    )
    warehouse.restate(BY_DAY, updated_df, periods=["2018-11-01", "2018-11-02"])
    assert holds(warehouse.read(BY_DAY), (10, DAYS[0]), (2, DAYS[2]), (3, None))
    assert warehouse.unused_paths(BY_DAY) == [
        f"{warehouse.path(BY_DAY)}/on={replaced}/load=first.{write_id}"
        for replaced in DAYS[:2]
    ]


def test_failed_overwrite_is_invisible_and_retry_is_idempotent(
    spark, warehouse, monkeypatch
):
    def increment_ids():
        df = warehouse.read(NUMBERS)
        warehouse.restate(NUMBERS, df.withColumn("id", col("id") + 1), "add-one")

    warehouse.append(NUMBERS, spark.range(2))
    with crash_on(monkeypatch, warehouse, "commit"), pytest.raises(Crash):
        increment_ids()
    snapshot_df = warehouse.read(NUMBERS)
    for _ in range(2):
        increment_ids()
        assert holds(warehouse.read(NUMBERS), (1,), (2,))
    assert holds(snapshot_df, (0,), (1,))


def test_retry_with_fewer_partitions_hides_failed_attempt(spark, warehouse):
    warehouse.write(BY_DAY, create_days_df(spark), "load")
    commit_metadata = warehouse.append(BY_DAY, create_days_df(spark, DAYS[:1]), "load")
    assert (commit_metadata["rows"], commit_metadata["periods"]) == (1, ["2018-11-01"])
    assert holds(warehouse.read(BY_DAY), (0, DAYS[0]))
    assert len(warehouse.unused_paths(BY_DAY)) == len(DAYS)


def test_repeated_put_replaces_previous_partitions_of_load(spark, warehouse):
    warehouse.put(BY_DAY, create_days_df(spark), "load")
    warehouse.put(BY_DAY, create_days_df(spark, DAYS[:1]), "load")
    assert holds(warehouse.read(BY_DAY), (0, DAYS[0]))


def test_read_periods_prunes_partitions(spark, warehouse):
    warehouse.append(BY_DAY, create_days_df(spark))
    (file,) = warehouse.read_periods(BY_DAY, ["2018-11-02"]).inputFiles()
    assert "on=2018-11-02" in file


def test_reset_does_not_overwrite_unmanaged_directory(spark, warehouse):
    unmanaged_file = Path(warehouse.location, "users", "photo.txt")
    write_file(unmanaged_file, "not a table")
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        warehouse.reset()
    assert unmanaged_file.read_text() == "not a table"


def test_job_deletes_only_its_own_uncommitted_files(spark, warehouse):
    def list_data_files() -> set[Path]:
        return set(Path(warehouse.location).rglob("load=*/*.parquet"))

    warehouse.append(BY_DAY, create_days_df(spark), "kept")
    warehouse.discard(BY_DAY, "kept")
    warehouse.write(BY_DAY, create_days_df(spark), "stopped")
    earlier_files = list_data_files()
    dropped_path = warehouse.path(BY_DAY)

    later_job = Warehouse(spark, warehouse.location)
    later_job.write(BY_DAY, create_days_df(spark), "stopped")
    later_job.discard(BY_DAY, "stopped")
    later_job.reset([BY_DAY])
    assert list_data_files() == earlier_files and len(earlier_files) == 2 * len(DAYS)
    assert warehouse.read(BY_DAY).isEmpty() and warehouse.unused_paths(BY_DAY) == [
        dropped_path
    ]


def test_opening_nonexistent_warehouse_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no warehouse"):
        Warehouse.existing(spark, str(tmp_path / "typo"))


def test_scratch_folders_are_under_configured_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
