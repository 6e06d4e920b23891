"""End-to-end tests for each CLI command. Texts, chat turns and passwords are synthetic."""

import gzip
import os
from itertools import count

import pytest

from playmart.llm import cli
from playmart.llm.queries import RANK_FILE
from tests.llm.support import documents, random_text
from tests.llm.test_warc import response, revisit
from tests.support import parse_timestamp, make_df, holds


@pytest.fixture
def run(spark, tmp_path):
    """Write any DataFrame arguments to Parquet, run a command and read its output."""
    paths = (str(tmp_path / f"table-{i}") for i in count())

    def to_cli_argument(value):
        if isinstance(value, str):
            return value
        value.write.parquet(path := next(paths))
        return path

    def run_command(command, source, *options):
        output = next(paths)
        cli.main(
            [command, to_cli_argument(source), output, *map(to_cli_argument, options)]
        )
        return spark.read.parquet(output)

    return run_command


def test_chats_formats_plain_text_turns(spark, run):
    turns = make_df(
        spark,
        "conv_id long, turn int, role string, text string",
        [(1, 0, "user", "Hi")],
    )
    assert holds(
        run("chats", turns).select("text"), ("<s><|turn|>user<|content|>Hi</s>",)
    )


def test_licenses_accepts_custom_license_directory(spark, run, tmp_path):
    (license_dir := tmp_path / "known").mkdir()
    (license_dir / "Own.txt").write_text("Do as you like.")
    docs = documents(spark, ["DO AS YOU LIKE", "License: MIT"])
    actual = run("licenses", docs, "--known", str(license_dir)).filter("line_no = 0")
    assert holds(actual.select("doc_id", "license_id"), (0, "Own"), (1, "MIT"))


def test_filters_can_be_chained(spark, run, pick):
    clean = random_text(pick, 80)
    contaminated = random_text(pick, 80)
    docs = documents(spark, [clean, "short", clean, contaminated])
    docs = run(
        "quality",
        docs,
        "--labels",
        make_df(spark, "doc_id long, quality int", [(0, 1)]),
    )
    docs = run("duplicates", docs)
    docs = run(
        "leaks",
        docs,
        "--benchmark",
        documents(spark, [contaminated]).toDF("item_id", "text"),
    )
    assert holds(docs, (0, clean))


def test_passages_removes_duplicate_passages(spark, run, pick):
    passage = f"{random_text(pick, 30)}."
    actual = run("passages", documents(spark, [passage, f"New. {passage}"]))
    assert holds(actual.select("doc_id", "text"), (0, passage), (1, "New. "))


def test_revisits_resolves_responses_across_files(run, tmp_path):
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "first.warc.gz").write_bytes(
        gzip.compress(response("page", 1, 'ETag: "1"'))
    )
    (crawl_dir / "second.warc").write_bytes(revisit("again", 2, 'ETag: "1"'))
    actual = run("revisits", str(crawl_dir)).select("record_id", "outcome", "payload")
    assert holds(actual, ("again", "resolved", b"page"))


def test_secrets_report_contains_offsets_without_values(spark, run):
    actual = run("secrets", documents(spark, ["token=made-up-for-a-test"]), "--report")
    assert holds(actual, (0, "assign", 6, 24, None, None))


def test_urls_drops_captures_fetched_after_blocklisting(spark, run):
    before, listed_at, after = (
        parse_timestamp(f"2018-11-0{day} 12:00") for day in (1, 2, 3)
    )
    fetches = [("http://example.com/", fetched_at) for fetched_at in (before, after)]
    captures = make_df(spark, "url string, fetched_at timestamp_ntz", fetches)
    schema = "list_name string, pattern string, action string, dated timestamp_ntz, expires date"
    entries = make_df(
        spark, schema, [("spam", "example.com", "block", listed_at, None)]
    )
    assert holds(run("urls", captures, "--entries", entries), fetches[0])


def test_tokens_round_trip(spark, run):
    ranks_args = "--ranks", f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    encoded = run("tokens", documents(spark, ["Grüße 😀"]), *ranks_args)
    assert holds(
        run("tokens", encoded, *ranks_args, "--decode"), (0, "Grüße 😀".encode())
    )
