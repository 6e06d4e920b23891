"""The corpus operators as commands: ``python -m playmart.llm COMMAND INPUT OUTPUT``."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.llm import (
    byte_bpe,
    chat,
    decontamination,
    quality,
    secret_scan,
    simhash,
    url_lists,
    warc,
)
from playmart.llm.corpus import repartition_small_scan
from playmart.llm.license_catalog import load_common_licenses, read_licenses
from playmart.llm.licenses import scan_licenses
from playmart.llm.sentence_spans import SpanRule, remove_repeated_spans
from playmart.llm.warc_files import read_records
from playmart.session import build_session

Job = Callable[[SparkSession, Namespace], DataFrame]


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(args.input))


def _format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Format conversation turns (conv_id, turn, role, and parts or text) as training text."""
    turns = _read_input(spark, args)
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", chat.text_parts(col("text")))
    return chat.format_conversations(turns)


def _detect_licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find documents and lines that match a known license or license notice."""
    known_licenses = load_common_licenses(spark)
    if args.known:
        known_licenses = known_licenses.unionByName(read_licenses(spark, args.known))
    return scan_licenses(_read_input(spark, args), known_licenses)


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents contaminated by a benchmark item."""
    job = (
        decontamination.find_contamination
        if args.report
        else decontamination.decontaminate
    )
    benchmark = spark.read.parquet(args.benchmark)
    return job(_read_input(spark, args), benchmark, min_coverage=args.min_coverage)


def _filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn quality rules from labels, print them, and drop the documents that fail."""
    docs = _read_input(spark, args)
    rules = quality.learn_rules(
        docs, spark.read.parquet(args.labels), args.max_examples
    )
    print(rules.sql())
    return (quality.judge_quality if args.report else quality.keep_good)(docs, rules)


def _deduplicate_passages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove previously seen sentence spans from each document."""
    return remove_repeated_spans(
        _read_input(spark, args), SpanRule(sentences=args.sentences)
    )


def _resolve_revisits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconstruct pages from the not-modified revisit records in a folder of WARC files."""
    return warc.resolve_revisits(warc.parse_records(read_records(spark, args.input)))


def _deduplicate_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document per group of near duplicates."""
    job = simhash.near_duplicate_groups if args.report else simhash.drop_near_duplicates
    return job(_read_input(spark, args), max_distance=args.max_distance)


def _redact_secrets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Redact passwords and keys in each document."""
    docs = _read_input(spark, args)
    if args.report:
        return secret_scan.find_secrets(docs)
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def _filter_urls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop rows whose url was blocked as of fetched_at."""
    job = url_lists.judge_captures if args.report else url_lists.drop_blocked
    return job(_read_input(spark, args), spark.read.parquet(args.entries))


def _run_tokenizer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode documents as token ids, or decode token ids to bytes."""
    model = byte_bpe.serialize_model(byte_bpe.read_ranks(args.ranks))
    return (byte_bpe.decode if args.decode else byte_bpe.encode)(
        _read_input(spark, args), model
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart.llm",
        description="Prepare a text corpus. Tables are Parquet; documents have doc_id and text.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, report_help: str | None = None) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="table or folder to read")
        subparser.add_argument("output", help="new folder for the result")
        if report_help:
            subparser.add_argument(
                "--report", action="store_true", help=f"write {report_help} instead"
            )
        return subparser.add_argument

    add_command("chats", _format_chats)
    add_option = add_command("licenses", _detect_licenses)
    add_option("--known", help="folder with further licences, as <license_id>.txt")
    add_option = add_command("leaks", _decontaminate, "the leaks and their tiles")
    add_option("--benchmark", required=True, help="table with item_id and text")
    add_option(
        "--min-coverage",
        type=float,
        default=decontamination.MIN_COVERAGE,
        help="of an item",
    )
    add_option = add_command(
        "quality", _filter_quality, "each document's counts and verdict"
    )
    add_option(
        "--labels", required=True, help="table with doc_id and quality, 0 being bad"
    )
    add_option(
        "--max-examples",
        type=int,
        default=quality.MAX_EXAMPLES,
        help="labels to learn from",
    )
    add_option = add_command("passages", _deduplicate_passages)
    add_option(
        "--sentences", type=int, default=SpanRule.sentences, help="sentences in a run"
    )
    add_command("revisits", _resolve_revisits)
    add_option = add_command(
        "duplicates", _deduplicate_documents, "each document's group"
    )
    add_option(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="bits that may differ",
    )
    add_command("secrets", _redact_secrets, "the places of the secrets")
    add_option = add_command("urls", _filter_urls, "each row's verdict")
    add_option(
        "--entries",
        required=True,
        help="table with list_name, pattern, action, dated, expires",
    )
    add_option = add_command("tokens", _run_tokenizer)
    add_option("--ranks", required=True, help="local file with the vocabulary's ranks")
    add_option(
        "--decode", action="store_true", help="read token_ids and write their bytes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(SparkSession.getActiveSession() or build_session(), args).write.parquet(
        args.output
    )
