"""Test that the serialized BPE model matches tiktoken and that decoding round-trips exactly."""

import os

import pytest
import tiktoken

from playmart.llm import byte_bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, holds

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def load_ranks(file):
    return byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/{file}")


def build_tiktoken_encoder(ranks):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


def assert_matches_tiktoken(spark, ranks, texts):
    model = byte_bpe.serialize_model(ranks)
    encoded = byte_bpe.encode(
        with_conflicting_columns(documents(spark, texts)), model, round_trip=True
    )
    encode = build_tiktoken_encoder(ranks)
    rows = encoded.toArrow().sort_by("doc_id").to_pylist()
    for row, text in zip(rows, texts, strict=True):
        assert row["token_ids"] == encode(text or ""), ascii(text)[:200]
        assert row["decoded"] == (text or "").encode()


@pytest.mark.parametrize("file", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_matches_tiktoken_on_edge_case_and_long_texts(spark, pick, file):
    fragments = [
        *" \n\t'sdaé1٣!😀漢́ ▁",
        "  ",
        "'ll",
        "<|endoftext|>",
        "<unk>",
        "⟨unknown⟩",
    ]
    texts = ["".join(pick.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(pick, 60_000),
        "a" * 20_001,
        " " * 5000 + "x",
        "=-" * 4000,
    ]
    assert_matches_tiktoken(spark, load_ranks(file), texts)


def test_matches_tiktoken_across_unicode_code_points(spark):
    code_points = [point for point in range(0x40000) if not 0xD800 <= point < 0xE000]
    texts = [
        "".join(
            f"a{chr(point)}'s {chr(point)}1"
            for point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    assert_matches_tiktoken(spark, load_ranks(queries.RANK_FILE), texts)


def test_uses_token_unreachable_by_merges(spark):
    ranks = SINGLE_BYTES | {b"xyz": 256, b"aa": 257}
    assert_matches_tiktoken(spark, ranks, ["xyz", "xyzw", "aaaaa"])


def test_decode_handles_invalid_ids_nulls_and_empty_input(spark):
    model = byte_bpe.serialize_model(SINGLE_BYTES)
    rows = [
        (1, [104, 105]),
        (2, [195]),
        (3, []),
        (4, None),
        (5, [256]),
        (6, [-1]),
        (7, [1, None]),
    ]
    actual = byte_bpe.decode(
        make_df(spark, "doc_id long, token_ids array<int>", rows), model
    )
    assert holds(actual, *enumerate([b"hi", b"\xc3", b"", b"", None, None, None], 1))

    docs = documents(spark, ["é", "é"], [None, None])
    round_trip = byte_bpe.decode(
        with_conflicting_columns(byte_bpe.encode(docs, model)), model
    )
    assert holds(round_trip, *[(None, "é".encode())] * 2)
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), model), model).isEmpty()


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTES | {b"ab": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        byte_bpe.serialize_model(ranks)


def test_round_trips_all_corpus_documents(spark, medium_archive):
    encode = build_tiktoken_encoder(load_ranks(queries.RANK_FILE))

    def build_expected_row(doc):
        ids = encode(doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(doc["text"]),
        )

    expected = map(build_expected_row, table(medium_archive, "documents"))
    assert holds(queries.token_round_trip(spark, medium_archive), *expected)
