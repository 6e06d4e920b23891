"""Tests for reading synthetic WARC files, some with deliberately malformed or forged records."""

import gzip

import pytest
from pyspark.sql import SparkSession

from playmart.llm.warc import parse_records
from playmart.llm.warc_files import read_records
from playmart.session import settings
from tests.llm.support import has_shuffle
from tests.llm.test_warc import response, revisit
from tests.support import holds


def read(spark, input_dir):
    return parse_records(read_records(spark, str(input_dir)))


def test_payloads_round_trip_through_plain_and_gzipped_files(spark, tmp_path, pick):
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"WARC/",
        b"WARC",
        b"\r\nWARC/1.1\r\n",
        b"\xff\x00",
    ]
    forged = response("forged", 9)
    payloads = [b"", pick.randbytes(300_000), b"\r\n"]
    payloads += [
        *(b"".join(pick.choices(fragments, k=200)) for _ in range(100)),
        forged * 3,
    ]
    records = [
        response(str(n), 1, payload=payload) for n, payload in enumerate(payloads)
    ]
    (tmp_path / "day").mkdir()
    (tmp_path / "day/plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(forged)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        result_df = read(spark, tmp_path).select("record_id", "truncated", "payload")
        expected = [(str(n), False, payload) for n, payload in enumerate(payloads)]
        assert holds(result_df, *expected, *expected) and not has_shuffle(result_df)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4096"


@pytest.mark.parametrize("length", [b"90", b"999999", b"9" * 30, b"unknown"])
def test_invalid_content_length_does_not_affect_other_records(spark, tmp_path, length):
    malformed = response("b", 2).replace(
        b"content-length: 17", b"content-length: " + length
    )
    truncated = response("e", 5, payload=b"x" * 50)[:-5]
    records = [
        response("a", 1),
        malformed,
        revisit("c", 3),
        response("d", 4),
        truncated,
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    result_df = read(spark, tmp_path).select("record_id", "truncated")
    assert holds(result_df, *((record_id, record_id in "be") for record_id in "abcde"))


def test_read_succeeds_when_startup_config_is_set_on_running_session(spark, tmp_path):
    assert (
        SparkSession.builder.config("spark.task.maxFailures", "4").getOrCreate()
        is spark
    )
    (tmp_path / "crawl.warc").write_bytes(response("a", 1))
    assert holds(read(spark, tmp_path).select("record_id"), ("a",))
