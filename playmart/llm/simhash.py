"""Near-duplicate detection using SimHash (Charikar, 2002) and an inverted index on bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. The index generates candidate pairs with matching bytes, a count filter keeps those
that reach this minimum, and their exact Hamming distance is then checked.

A bucket keyed on a single byte would hold 1/256 of all fingerprints, and pairing them is quadratic,
so each bucket is keyed on ``key_bytes`` byte positions. Among any ``key_bytes + d`` positions, a
near-duplicate pair matches in at least ``key_bytes``, so indexing every combination misses no pair.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    shiftright,
    struct,
    when,
)

from playmart.llm.batches import map_texts
from playmart.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    keep_documents,
    exclude_documents,
)
from playmart.operators.dimensions import broadcast_if_small
from playmart.operators.graphs import find_connected_components
from playmart.operators.joins import null_safe_join, with_group_aggregates
from playmart.session import scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

KEY_BYTES = 5
MAX_BUCKET_SIZE = 32

_BYTES, _BITS = 8, 64
_SHINGLES_PER_BATCH = 2**15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    n_shingles = 0
    bit_counts = np.zeros(_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        n_shingles += len(bits)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [
        pa.array([_fingerprint(text, shingle_words) for text in encoded], pa.int64())
    ]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` columns and the 64-bit SimHash ``fingerprint`` of each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. A text shorter than a shingle is
    treated as one shingle, and a text with no words has fingerprint 0.
    """
    batch_fn = partial(_fingerprint_batch, shingle_words)
    return map_texts(select_keyed_texts(docs), lambda: batch_fn, "fingerprint bigint")


def _mask_combinations(base_masks: Sequence[int], sizes: Sequence[int]) -> Column:
    """Return the union of each ``base_masks`` combination of the given sizes, as signed longs."""
    masks = [sum(subset) for size in sizes for subset in combinations(base_masks, size)]
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    return expr(f"array({', '.join(f'{mask}L' for mask in signed_masks)})")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    key_bytes: int = KEY_BYTES,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) connecting all near-duplicate ``fingerprints``.

    Expects distinct fingerprints. Only buckets of up to ``max_bucket_size`` are self-joined. Larger
    buckets come from large near-duplicate clusters and use a meet-in-the-middle search, which is
    also exact.
    """
    if not 0 <= max_distance <= _BYTES - 2 or key_bytes < 1:
        raise ValueError(
            "a close pair must share two bytes, and a list stand for at least one"
        )
    min_shared_bytes = _BYTES - max_distance
    key_bytes = min(key_bytes, min_shared_bytes)
    byte_masks = [0xFF << 8 * position for position in range(key_bytes + max_distance)]
    postings = fingerprints.select(
        "fingerprint",
        explode(_mask_combinations(byte_masks, [key_bytes])).alias("positions"),
    ).withColumn("bytes", expr("fingerprint & positions"))

    bucket_key = ["positions", "bytes"]
    shared_buckets = postings.groupBy(bucket_key).count().filter("count > 1")
    candidates = scratch_table(
        postings.join(broadcast_if_small(shared_buckets), bucket_key)
    )
    small_buckets = candidates.filter(col("count") <= max_bucket_size).select(
        *bucket_key, "fingerprint"
    )
    pairs = (
        small_buckets.join(small_buckets.toDF(*bucket_key, "other"), bucket_key)
        .filter("other < fingerprint")
        .drop(*bucket_key)
    )
    large_bucket_members = (
        candidates.filter(col("count") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )

    diff_bits = expr("fingerprint ^ other")
    shared_bytes = sum(
        (shiftright(diff_bits, 8 * position).bitwiseAND(0xFF) == 0).cast("int")
        for position in range(_BYTES)
    )
    return (
        pairs.unionByName(
            _find_meet_in_middle_edges(large_bucket_members, max_distance)
        )
        .filter(shared_bytes >= min_shared_bytes)
        .filter(bit_count(diff_bits).between(1, max_distance))
    )


def _find_meet_in_middle_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect near-duplicate fingerprints at a cost linear in their number, regardless of density.

    Two fingerprints are within ``max_distance`` if and only if they can reach a common value, each
    using its half of the allowed bit flips. All fingerprints that reach a value are linked to the
    smallest one that reaches it in at most ``max_distance // 2`` flips.
    """
    hub_radius = max_distance // 2
    flip_masks = _mask_combinations(
        [1 << bit for bit in range(_BITS)], range(max_distance - hub_radius + 1)
    )
    neighbors = fingerprints.select(
        "fingerprint", explode(flip_masks).alias("flips")
    ).select(
        "fingerprint",
        expr("fingerprint ^ flips AS point"),
        bit_count("flips").alias("steps"),
    )
    hubs = (
        neighbors.groupBy("point")
        .agg(
            F.min(when(col("steps") <= hub_radius, col("fingerprint"))).alias("other"),
            count("*").alias("visitors"),
        )
        .filter("visitors > 1 AND other IS NOT NULL")
    )
    return neighbors.join(hubs, "point").select("fingerprint", "other")


def _assign_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the ``compute_fingerprints`` rows, each with its connected component's ``root``."""
    fingerprints = scratch_table(compute_fingerprints(docs, shingle_words))
    vertices = scratch_table(fingerprints.select("fingerprint").distinct())
    roots = find_connected_components(
        find_near_duplicate_edges(vertices, max_distance)
    ).toDF("fingerprint", "root")
    return null_safe_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` columns, ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, where edges link
    fingerprints at most ``max_distance`` bits apart. Only distinct fingerprints are searched, so
    exact duplicates cost one row each.

    Null and empty texts have fingerprint 0, which is matched like any other. Texts are not
    truncated, and duplicate rows are preserved. ``component_id`` is null only if every ``doc_id``
    in the component is null. Other columns are ignored. Empty input gives empty output.
    """
    components = _assign_component_roots(docs, shingle_words, max_distance)
    return with_group_aggregates(
        components, ["root"], component_id=F.min("doc_id")
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, with all its columns.

    Exactly one row is kept per ``near_duplicate_groups`` group. Null IDs sort last. Ties on ID are
    broken by the smallest text hash, and ties between duplicate rows are broken arbitrarily.
    """
    sort_key = struct(isnull("doc_id").alias("is_nameless"), *DOCUMENT_KEY)
    components = _assign_component_roots(docs, shingle_words, max_distance)
    groups = with_group_aggregates(components, ["root"], least=F.min(sort_key))
    is_first = (sort_key == col("least")).alias("is_first")
    duplicate_keys = scratch_table(
        groups.groupBy(*DOCUMENT_KEY, is_first)
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    # Deduplicate only the tied rows, so that a few duplicates do not shuffle the whole corpus.
    return unique_docs.union(
        keep_documents(docs, tied_keys).dropDuplicates(["doc_id", "text"])
    )
