"""Tests for secret scanning. All keys and passwords here are fake test data."""

import math
import re
import uuid
from itertools import accumulate, pairwise
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from playmart.llm import queries, randomness, secret_scan
from playmart.llm.expressions import prefix_sums
from playmart.llm.randomness import ALPHABETS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    preserves_conflicting_columns,
    disable_broadcast,
    has_python_udf,
    has_shuffle,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, holds

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def plain_spans(text, with_names=False):
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def tricky_texts(pick):
    fragments = [
        "token",
        "Api_Key",
        "paſsword",
        "secret",
        "'",
        " ",
        ":",
        "=",
        "AKIA",
        "😀",
        "\n",
    ]
    fragments += ["0123abcd", "EXAMPLE7", "deadbeef", "x", "﻿"]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(pick.choices(fragments, k=80)) for _ in range(300)),
    ]


def test_pattern_spans_use_exact_code_point_offsets(spark, tricky_texts):
    result_df = secret_scan.with_secrets(documents(spark, tricky_texts))
    spans = [
        [span[:3] for span in row.secrets if span.kind != "random"]
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert spans == list(map(plain_spans, tricky_texts)) and not has_python_udf(
        result_df
    )
    assert {kind for doc_spans in spans for kind, *_ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_prefix_sums_match_accumulate_across_array_lengths(spark, pick):
    arrays = [
        [pick.randrange(2**31) for _ in range(size)]
        for size in [*range(70), 1024, 1025]
    ]
    df = make_df(spark, "numbers array<int>", [(array,) for array in arrays])
    for numbers, sums in df.select("numbers", prefix_sums(df.numbers)).collect():
        assert sums == list(accumulate(numbers))


def test_scan_and_redaction_do_not_shuffle_with_broadcast_disabled(spark, tricky_texts):
    docs_df = documents(spark, tricky_texts)
    with disable_broadcast(spark):
        assert not has_shuffle(secret_scan.with_secrets(docs_df))
        assert not has_shuffle(secret_scan.redact_secrets(docs_df))


def test_redacts_stream_with_precalibrated_thresholds(spark, pick, tmp_path):
    key = "".join(pick.choices(ALPHABETS["base62"], k=40))
    pattern = "aB3x" * 10
    thresholds = secret_scan.calibrate_thresholds(documents(spark, ["Zq7" * 14]))
    docs_df = documents(spark, [key, pattern, None])
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    docs_df.write.parquet(str(input_dir))
    stream_df = spark.readStream.schema(docs_df.schema).parquet(str(input_dir))
    writer = secret_scan.redact_secrets(stream_df, thresholds=thresholds).writeStream
    checkpoint_dir = str(tmp_path / "progress")
    query = writer.trigger(availableNow=True).start(
        str(output_dir), checkpointLocation=checkpoint_dir
    )
    query.awaitTermination()
    assert holds(
        spark.read.parquet(str(output_dir)), (0, "[SECRET]"), (1, pattern), (2, None)
    )


def test_redacts_exactly_the_detected_spans(spark, tricky_texts):
    def reference_redaction(row):
        secret_offsets = {
            i for span in row.secrets for i in range(span.start, span.end)
        }
        masked_chars = (
            "█" if i in secret_offsets else char
            for i, char in enumerate(row.text or "")
        )
        return row.doc_id, row.text and re.sub("█+", "[SECRET]", "".join(masked_chars))

    docs_df = documents(spark, tricky_texts)
    expected = map(reference_redaction, secret_scan.with_secrets(docs_df).collect())
    with disable_broadcast(spark):
        assert holds(secret_scan.redact_secrets(docs_df), *expected)


def test_randomness_p_values_match_reference_formulas(spark, pick):
    def upper_tail(z):
        return 1 - NormalDist().cdf(z)

    def reference_p_values(token):
        codes = [int(symbol, 16) for symbol in token]
        num_pairs = len(token) - 1
        expected_count = len(codes) / 16
        chi_square = sum(
            (codes.count(code) - expected_count) ** 2 / expected_count
            for code in range(16)
        )
        transitions = sum((a < 8) != (b < 8) for a, b in pairwise(codes))
        serial = sum((a - 7.5) * (b - 7.5) for a, b in pairwise(codes)) / 21.25
        return (
            upper_tail(
                ((chi_square / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135)
            ),
            2 * upper_tail(abs(transitions - num_pairs / 2) / math.sqrt(num_pairs / 4)),
            2 * upper_tail(abs(serial) / math.sqrt(num_pairs)),
        )

    tokens = [
        "".join(pick.choices(ALPHABETS["hex"], k=length)) for length in range(20, 80)
    ]
    tokens_df = make_df(
        spark, "token string", [(token,) for token in [*tokens, ALPHABETS["hex"] * 3]]
    )
    p_values_col = randomness.run_randomness_tests(col("token"), lit("hex"))
    for token, actual in tokens_df.select("token", p_values_col).collect():
        expected = pytest.approx(reference_p_values(token), abs=1e-6)
        assert (actual.symbols, actual.runs, actual.serial) == expected


def test_fdr_thresholds_match_benjamini_hochberg_per_family(spark, pick):
    rows = [
        (family, 10 ** -((pick.randrange(spread) + 0.001) / 20))
        for family, spread in enumerate([15, 30, 45, 90])
        for _ in range(100)
    ]
    expected = []
    for family in range(4):
        sorted_p = sorted(p for row_family, p in rows if row_family == family)
        passing = [
            p for rank, p in enumerate(sorted_p, 1) if p <= 0.07 * rank / len(sorted_p)
        ]
        expected += [(family, p) for p in sorted_p if p > max(passing, default=0)]
    p_values_df = make_df(spark, "family int, p_value double", rows)
    thresholds = randomness.compute_fdr_thresholds(
        p_values_df.withColumn("rate", lit(0.07))
    )
    is_significant = randomness.is_significant(
        p_values_df.p_value, p_values_df.family, thresholds
    )
    assert holds(p_values_df.filter(~is_significant), *expected)
    assert 200 < len(expected) < 350


def test_detects_random_keys_but_not_structured_strings(spark, pick):
    keys = [
        "".join(pick.choices(alphabet, k=pick.choice([24, 32, 40, 88])))
        for alphabet in ALPHABETS.values()
        for _ in range(100)
    ]
    terms = "get user account session handler request stream reader content service index".split()
    factories = [
        lambda: "".join(pick.sample(terms, 5)),
        lambda: "".join(map(str.title, pick.sample(terms, 5))),
        lambda: "_".join(pick.sample(terms, 4)).upper() + "_V2",
        lambda: "/".join(pick.sample(terms, 4)) + "/2018/11",
        lambda: str(uuid.UUID(int=pick.getrandbits(128))),
        lambda: "".join(pick.choices(ALPHABETS["base62"], k=4)) * 8,
        lambda: pick.choice(list(ALPHABETS.values())) * 2,
    ]
    non_secrets = [factory() for factory in factories for _ in range(100)]
    docs_df = documents(spark, [f"see {token} here" for token in keys + non_secrets])
    detected_df = secret_scan.find_secrets(docs_df).filter("kind = 'random'")
    counts = to_multiset(detected_df, col("doc_id") < len(keys))
    assert counts[True,] > 0.96 * len(keys) and counts[False,] < 0.01 * len(non_secrets)


def test_handles_long_texts_duplicates_null_ids_and_empty_input(spark, pick):
    blob = "".join(pick.choices(ALPHABETS["base64"], k=200_000)) + "=="
    line = "é token=made-up-for-a-test\n"
    redacted = "é token=[SECRET]\n"
    docs_df = documents(
        spark, [line * 30_000, blob, line, line, "clean"], [1, 2, None, None, None]
    )
    result_df = secret_scan.redact_secrets(with_conflicting_columns(docs_df))
    expected = (
        (1, redacted * 30_000),
        (2, "[SECRET]"),
        (None, redacted),
        (None, redacted),
        (None, "clean"),
    )
    assert holds(
        result_df.select("doc_id", "text"), *expected
    ) and preserves_conflicting_columns(result_df)
    assert secret_scan.with_secrets(docs_df.limit(0)).isEmpty()


def test_secret_spans_summarizes_every_document(spark, medium_archive):
    def reference_summary(doc):
        spans = plain_spans(doc["text"], with_names=True)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in RULES)
        return (
            doc["doc_id"],
            *counts,
            digest(",".join(":".join(map(str, span)) for span in spans)),
        )

    expected = map(reference_summary, table(medium_archive, "documents"))
    assert holds(queries.secret_spans(spark, medium_archive).drop("spans"), *expected)


def test_summary_lists_full_matches_whose_value_meets_min_length(
    spark, tricky_texts, tmp_path
):
    texts = ["😀 Token = '0000000000000000' password=too-short", *tricky_texts]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    summaries = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    first_doc_spans = "assign:2:27,hex:11:27"
    assert tuple(summaries[0]) == (0, 1, 0, 1, digest(first_doc_spans), first_doc_spans)
    for text, row in zip(texts, summaries, strict=True):
        expected = [
            ":".join(map(str, span)) for span in plain_spans(text, with_names=True)
        ]
        assert row.base_sha256 == digest(",".join(expected))
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected
