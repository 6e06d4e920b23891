"""Tests for SimHash fingerprints and groups against per-bit voting and all-pairs references."""

import re
from itertools import combinations

import pytest
import xxhash

from playmart.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    disable_broadcast,
    random_text,
    split_words,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, holds


def reference_fingerprint(text, shingle_words=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = (
        " ".join(words[start : start + shingle_words]).encode() for start in starts
    )
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    majority_bits = (
        "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
    )
    return int("".join(majority_bits) or "0", 2)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_cases_and_long_texts(
    spark, pick, shingle_words
):
    texts = [*EDGE_CASE_TEXTS, "A b c d", "la " * 70_000, random_text(pick, 40_000)]
    result_df = simhash.compute_fingerprints(
        with_conflicting_columns(documents(spark, texts)), shingle_words
    )
    expected = (
        to_signed_int64(reference_fingerprint(text, shingle_words)) for text in texts
    )
    assert holds(result_df.select("doc_id", "fingerprint"), *enumerate(expected))


@pytest.mark.parametrize(
    "distance, key_bytes, max_list",
    [(2, 5, 32), (2, 1, 1000), (2, 5, 1), (2, 8, 3), (1, 5, 2), (3, 4, 4), (0, 5, 32)],
)
def test_edges_yield_same_components_as_all_pairs(
    spark, pick, distance, key_bytes, max_list
):
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(500):
        flipped_bits = pick.sample(range(pick.choice([12, 64])), pick.randrange(1, 5))
        fingerprints.append(
            pick.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(fingerprints)
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark, "fingerprint long", [(to_signed_int64(value),) for value in fingerprints]
    )
    edge_rows = simhash.find_near_duplicate_edges(
        fingerprints_df, distance, key_bytes, max_list
    ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in edge_rows]
    assert all((src ^ dst).bit_count() <= distance for src, dst in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def test_edge_count_is_linear_in_dense_group_size(spark):
    dense_df = spark.range(2**13).toDF("fingerprint")
    assert simhash.find_near_duplicate_edges(dense_df).count() < 65 * 2**13


def test_keeps_one_document_per_group(spark, pick):
    text = random_text(pick, 5000)
    other_text = random_text(pick, 100)
    null_id_text = random_text(pick, 100)
    rows = [(5, text), (3, f"{text.upper()} more"), (None, text), (None, null_id_text)]
    rows += [(7, other_text), (7, other_text), (8, None), (9, ""), (10, " ")]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    groups_df = simhash.near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert holds(groups_df, *zip(ids, [3, 3, 3, None, 7, 7, 8, 8, 8]))
    with disable_broadcast(spark):
        deduped_df = simhash.drop_near_duplicates(docs_df)
        assert holds(
            deduped_df.select("doc_id"), (3,), (None,), (7,), (8,)
        ) and preserves_conflicting_columns(deduped_df)
    assert simhash.drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_keeps_one_row_for_near_duplicates_with_same_or_null_id(spark, pick):
    text = random_text(pick, 100)
    null_id_text = random_text(pick, 100)
    texts = [
        text,
        text.upper(),
        f" {text}",
        null_id_text,
        null_id_text.upper(),
        null_id_text.upper(),
    ]
    docs_df = documents(spark, texts, [1, 1, 1, None, None, None])
    assert holds(simhash.drop_near_duplicates(docs_df).select("doc_id"), (1,), (None,))


def test_deduplicates_repeated_row_without_dropping_unrelated_rows(spark, pick):
    rows = list(enumerate(random_text(pick, 60) for _ in range(20)))
    docs_df = make_df(
        spark, "doc_id long, text string", [*rows, *[rows[3]] * 10, (30, rows[3][1])]
    )
    assert holds(simhash.drop_near_duplicates(docs_df), *rows)


def test_corpus_groups_match_all_pairs_reference(spark, medium_archive):
    docs = table(medium_archive, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_components(fingerprints, similar_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert similar_pairs and holds(
        queries.near_duplicates(spark, medium_archive), *expected
    )
