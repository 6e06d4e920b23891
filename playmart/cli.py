"""Command-line interface: ``python -m playmart <command> ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from playmart import reports
from playmart.analytics import charts
from playmart.plans import daily, erasure, etl, publishing, repair
from playmart.plans.staging import LoadError
from playmart.plans.star import StoredStar
from playmart.quality import audits
from playmart.session import build_session, materialize
from playmart.sources import json_files, path_mapping
from playmart.sources.json_records import SONG_FEED, event_feed
from playmart.streaming import awaiting, dedupe, hourly, ingest, spells, trending
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    CORE_TABLES,
    HELPER_TABLES,
    ERROR_TABLES,
    SONGPLAYS,
)

QUERY_MODULES = (
    "sources.queries",
    "warehouse.queries",
    "plans.queries",
    "plans.stage_queries",
    "plans.upkeep_queries",
    "quality.queries",
    "analytics.queries",
    "streaming.queries",
    "discovery.queries",
    "models.queries",
)
STREAM_TABLES = (
    awaiting.RESOLVED_PLAYS,
    awaiting.PENDING_PLAYS,
    awaiting.SONG_ARRIVALS,
    dedupe.UNIQUE_PLAYS,
    hourly.HOURLY_PLAYS,
    hourly.HOURLY_USERS,
    hourly.LATE_PLAYS,
    spells.SPELLS,
    trending.TRENDING_SONGS,
    trending.SLOT_PLAYS,
)
LOAD_MODES = {"reload": etl.reload, "append": etl.append, "resume": etl.resume}


def discover_archive_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions by name. Each takes a session and an archive directory."""
    modules = [import_module(f"playmart.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> etl.Sources:
    max_errors = None if args.max_errors < 0 else args.max_errors
    json_paths = path_mapping.from_file(spark, args.log_paths)
    return etl.Sources(args.logs, json_paths, args.songs, max_errors)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse(spark, args.warehouse).create()


def _list_unused_paths(warehouse: Warehouse) -> list[str]:
    tables = (
        *CORE_TABLES,
        *ERROR_TABLES,
        *HELPER_TABLES,
        *STREAM_TABLES,
        repair.QUARANTINE,
    )
    return [path for table in tables for path in warehouse.unused_paths(table)]


def _publish_and_report_unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the star schema if ``--database`` is set, and print any unused directories."""
    if args.database:
        publishing.publish(warehouse, args.database)
    if unused_paths := _list_unused_paths(warehouse):
        print(
            "These folders are no longer read, but keep their rows until you remove them:"
        )
        print(*unused_paths, sep="\n")


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.reset()
    _publish_and_report_unused(warehouse, args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    LOAD_MODES[args.command](warehouse, _build_sources(spark, args)).report().show()
    _publish_and_report_unused(warehouse, args)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    daily.load_delivery(warehouse, _build_sources(spark, args), args.day, args.backfill)
    _publish_and_report_unused(warehouse, args)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse.existing(spark, args.warehouse)
    erasure.erase(warehouse, spark.read.parquet(args.accounts))
    _publish_and_report_unused(warehouse, args)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publishing.publish(Warehouse.existing(spark, args.warehouse), args.database)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    feed = event_feed(path_mapping.from_file(spark, args.log_paths))
    log_counts_df = json_files.count_outcomes(spark, args.logs, feed)
    counts_df = log_counts_df.unionByName(
        json_files.count_outcomes(spark, args.songs, SONG_FEED)
    )
    counts_df.orderBy(counts_df.columns).show(truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse.existing(spark, args.warehouse)
    warehouse.compact(SONGPLAYS, args.max_folders)
    _publish_and_report_unused(warehouse, args)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in _list_unused_paths(Warehouse.existing(spark, args.warehouse)):
        print(path)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    feed = event_feed(path_mapping.from_file(spark, args.log_paths))
    warehouse = Warehouse(spark, args.warehouse)
    ingest.load_files(warehouse, feed, args.logs, args.every).awaitTermination()


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    star = StoredStar(Warehouse.existing(spark, args.warehouse))
    pk_audit = materialize(audits.summarize_keys(star))
    fk_audit = materialize(audits.foreign_keys(star))
    pk_audit.show()
    fk_audit.show()
    orphaned_plays = fk_audit.filter("child_table = 'songplays' AND orphan_rows > 0")
    return (
        0
        if pk_audit.filter("repeated_keys > 0").isEmpty() and orphaned_plays.isEmpty()
        else 1
    )


def _titles(spark: SparkSession, args: argparse.Namespace) -> None:
    star = StoredStar(
        Warehouse.existing(spark, args.warehouse), args.start.date(), args.end.date()
    )
    _write_or_show(
        charts.get_played_song_titles(star, str(args.start), str(args.end)), args
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        reports.run(Warehouse.existing(spark, args.warehouse), args.name), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse.existing(spark, args.warehouse).register_views(CORE_TABLES + ERROR_TABLES)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(discover_archive_queries()[args.name](spark, args.archive), args)


def _list_queries() -> int:
    for name, query in discover_archive_queries().items():
        print(f"{name:29} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    warehouse, database, logs, songs, error_limit, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    database.add_argument(
        "--database", help="publish the star in this database of Spark's catalog"
    )
    logs.add_argument("--logs", required=True, help="folder tree of JSON activity logs")
    logs.add_argument(
        "--log-paths", required=True, help="file that maps log keys to columns"
    )
    songs.add_argument("--songs", required=True, help="folder tree of JSON song files")
    error_limit.add_argument(
        "--max-errors",
        type=int,
        default=0,
        help="bad records allowed per load; -1 for any number",
    )
    output.add_argument("--output", help="new folder for the whole result, as Parquet")
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    load_parents = (warehouse, database, logs, songs, error_limit)

    parser = argparse.ArgumentParser(
        prog="playmart",
        description="A song-play warehouse on Spark. @FILE reads options from a file, one a line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("create", _create, "create the tables that are missing", warehouse)
    add_command(
        "reset",
        _reset,
        "replace the staging and star tables by empty ones",
        warehouse,
        database,
    )
    add_command(
        "check", _check, "count good and bad records without loading any", logs, songs
    )
    add_command(
        "reload", _run, "reset, load the files and build the star", *load_parents
    )
    add_command("append", _run, "load and build again without a reset", *load_parents)
    add_command("resume", _run, "finish a run that was stopped", *load_parents)

    deliver = add_command(
        "deliver", _deliver, "merge in one day's files", *load_parents
    )
    deliver.add_argument("day", type=date.fromisoformat, help="the day of the delivery")
    deliver.add_argument(
        "--backfill", action="store_true", help="also correct earlier plays"
    )
    watch = add_command(
        "watch", _watch, "stage log files as they land", warehouse, logs
    )
    watch.add_argument(
        "--every", help="interval, such as '10 minutes'; without it, run once"
    )
    compact = add_command(
        "compact", _compact, "unite the folders of each play day", warehouse, database
    )
    compact.add_argument(
        "--max-folders", type=int, default=8, help="folders that a day may keep"
    )
    add_command(
        "unused", _unused, "list the folders that no reader needs any more", warehouse
    )
    erase = add_command(
        "erase", _erase, "erase accounts from the tables", warehouse, database
    )
    erase.add_argument(
        "accounts", help="Parquet table with their numbers in the column userid"
    )
    publish = add_command(
        "publish", _publish, "name the star's tables in Spark's catalog", warehouse
    )
    publish.add_argument("database", help="the database for the five names")

    add_command(
        "audit", _audit, "check the keys; the status is 1 if any is broken", warehouse
    )
    titles = add_command(
        "titles", _titles, "titles played in a range of time", warehouse, output
    )
    titles.add_argument("start", type=datetime.fromisoformat, help="inclusive")
    titles.add_argument("end", type=datetime.fromisoformat, help="exclusive")
    add_command(
        "sql", _sql, "run Spark SQL on the tables", warehouse, output
    ).add_argument("statement")
    report = add_command(
        "report", _report, "run a named report on the tables", warehouse, output
    )
    report.add_argument("name", choices=reports.names(), metavar="name")
    query = add_command(
        "query", _query, "run a named job or report on an archive", output
    )
    query.add_argument(
        "name", choices=sorted(discover_archive_queries()), metavar="name"
    )
    query.add_argument("--archive", required=True, help="folder of archived deliveries")
    subparsers.add_parser("list", help="say what each named job and report does")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        return (
            args.handler(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except (LoadError, ValueError) as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1
