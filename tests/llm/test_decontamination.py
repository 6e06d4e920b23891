"""Test decontamination and greedy string tiling against a brute-force reference."""

import re
from collections import Counter
from itertools import batched, product

import numpy as np
import pytest

from playmart.llm import decontamination, queries
from playmart.llm.decontamination import decontaminate, find_contamination
from playmart.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    disable_broadcast,
    random_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, make_df, holds


def reference_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_at(pattern_start, text_start):
        length = 0
        for pattern_token, text_token in zip(
            pattern[pattern_start:], text[text_start:]
        ):
            if pattern_token is None or pattern_token != text_token:
                break
            length += 1
        return pattern_start, text_start, length

    while True:
        start_pairs = product(range(len(pattern)), range(len(text)))
        tile = max(
            (match_at(*pair) for pair in start_pairs),
            key=lambda match: match[2],
            default=(0, 0, 0),
        )
        pattern_start, text_start, length = tile
        if length < min_match:
            return tiles
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append(tile)


def benchmark(spark, texts, ids=None):
    return make_df(
        spark, "item_id long, text string", zip(ids or range(len(texts)), texts)
    )


@pytest.mark.parametrize("min_match", [1, 2, 4])
def test_tiles_match_brute_force_reference(pick, min_match):
    for _ in range(300):
        alphabet = [1, 3, 5][: pick.randrange(1, 4)]
        pattern, text = (pick.choices(alphabet, k=pick.randrange(25)) for _ in range(2))
        actual = find_greedy_tiles(
            np.array(pattern, np.int64), np.array(text, np.int64), min_match
        )
        assert actual == reference_tiles(pattern, text, min_match)


@pytest.mark.parametrize("filter_words, common_seed", [(2**22, 16), (1, 1)])
def test_prefilters_have_no_false_negatives(
    spark, pick, monkeypatch, filter_words, common_seed
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    monkeypatch.setattr(decontamination, "COMMON_SEED", common_seed)
    items = [pick.choices("abcde", k=pick.randrange(2, 14)) for _ in range(12)]
    docs = [pick.choices("abcde", k=pick.randrange(40)) for _ in range(60)]
    expected = Counter()
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        covered = sum(length for *_, length in reference_tiles(item, doc, 3))
        if covered / len(item) >= 0.6:
            expected[doc_id, item_id, covered] += 1
    docs, items = ([" ".join(tokens) for tokens in texts] for texts in (docs, items))
    actual = find_contamination(documents(spark, docs), benchmark(spark, items), 3, 0.6)
    assert (
        len(expected) > 20
        and to_multiset(actual, "doc_id", "item_id", "covered_tokens") == expected
    )


def test_flags_reordered_passages_but_not_short_or_repeated_quotes(spark, pick):
    item = words(pick, 40)
    chunks = [" ".join(chunk) for chunk in batched(item, 5)]
    texts = [
        f"😀 İ {random_text(pick, 9)} "
        + f" — {random_text(pick, 3)}: ".join(reversed(chunks)).upper(),
        f"{random_text(pick, 30)} {' '.join(item[:19])}",
        ". ".join(chunks[:1] * 20),
    ]
    items = benchmark(spark, [" ".join(item)])
    (leak,) = find_contamination(documents(spark, texts), items).collect()
    assert (leak.doc_id, leak.coverage) == (0, 1.0)
    assert [texts[0][tile.start : tile.end].lower() for tile in leak.tiles] == chunks[
        ::-1
    ]


def test_handles_edge_case_long_and_repetitive_rows(spark, pick):
    item = random_text(pick, 20)
    repetitive_text = "la " * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(pick, 100_000)} {item}",
        item,
        item,
        "clean",
        repetitive_text * 10,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(8), None, None, None, 9])
    )
    items = [item, item, repetitive_text, None, "", "two words", "漢字かな次の文"]
    items = with_conflicting_columns(benchmark(spark, items, [1, 1, None, 2, 3, 4, 5]))
    actual = find_contamination(docs, items).select(
        "doc_id", "item_id", "covered_tokens"
    )
    assert holds(actual, (6, 5, 7), (7, 1, 20), (None, 1, 20), (9, None, 3000))
    with disable_broadcast(spark):
        clean_docs = decontaminate(docs, items)
        assert holds(
            clean_docs.select("text"),
            *((text,) for text in [*EDGE_CASE_TEXTS[:6], "clean"]),
        )
        assert preserves_conflicting_columns(clean_docs)


def test_handles_empty_tables(spark):
    docs = documents(spark, ["a b c d e"])
    items = benchmark(spark, ["a b c d e"])
    assert find_contamination(docs.limit(0), items).isEmpty()
    assert decontaminate(docs, items.limit(0)).count() == 1


def test_corpus_contamination_matches_quoted_benchmark_items(spark, medium_archive):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "

    docs = {
        doc["doc_id"]: normalize_text(doc) for doc in table(medium_archive, "documents")
    }
    items = {
        item["item_id"]: normalize_text(item)
        for item in table(medium_archive, "benchmark")
    }
    expected = [
        (doc, item) for doc, item in product(docs, items) if items[item] in docs[doc]
    ]
    actual = queries.benchmark_leaks(spark, medium_archive)
    assert expected and holds(actual.select("doc_id", "item_id"), *expected)
