"""Benchmark decontamination by greedy string tiling.

A document is contaminated if tiles of shared tokens, in any order, cover enough of a test item.

1. Extract each item's seeds: its n-grams of ``min_match`` tokens. A tile consists of shared seeds.
2. Scan the corpus once, reducing each document to the spans that pass a Bloom filter of the
   seeds. This eliminates nearly all documents, and no text is ever shuffled.
3. Join these excerpts to the items on seed, and prune pairs that cannot reach the minimum coverage.
4. Compute tiles for the remaining pairs.

No step introduces false negatives. The filter's size is capped, so the benchmark can be any size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from playmart.llm.batches import (
    Batches,
    Converter,
    to_list_array,
    map_batches,
    map_texts,
)
from playmart.llm.documents import DOCUMENT_KEY, select_keyed_texts, exclude_documents
from playmart.llm.expressions import total, sanitize_text
from playmart.llm.tiling import GAP, Tokenizer, find_greedy_tiles
from playmart.operators.joins import null_safe_join, with_group_aggregates
from playmart.session import scratch_table, get_shuffle_partitions

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A seed that occurs more often than this in the benchmark is boilerplate, such as a shared prompt.
COMMON_SEED = 16

# Maximum Bloom filter size in 64-bit words (32 MiB).
MAX_FILTER_WORDS = 2**22
_WORDS_PER_SEED = 4
_BIT_SHIFTS = (58, 52, 46)

TILES_SCHEMA = "array<struct<start:bigint,end:bigint,item_token:bigint,tokens:bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find documents whose tiles cover at least ``min_coverage`` of a benchmark item's tokens.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. Tokens are
    case-insensitive runs of letters and digits. Returns one row per document and leaked item, with
    ``DOCUMENT_KEY``, ``item_id``, ``item_tokens``, ``covered_tokens``, ``coverage`` and ``tiles``.
    Each tile has ``start`` and ``end`` (code point offsets in the document), ``item_token`` (the
    index of its first token in the item) and ``tokens`` (its length).

    Null texts, empty texts and items shorter than ``min_match`` tokens never match. Texts are not
    truncated. Duplicate rows count once, null ids are preserved, and other columns are ignored.
    The result is empty if either input is empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = _prepare_benchmark_items(benchmark, min_match, min_coverage)
    seed_count, min_tokens = items.agg(F.sum(size("seeds")), F.min("needed")).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, seed_count or 0)
    )
    make_extractor = partial(
        _make_excerpt_extractor, bloom_filter, min_match, min_tokens or 0
    )
    schema = ", ".join(
        f"{name} array<bigint>" for name in ("excerpt", "starts", "ends", "seeds")
    )
    excerpts = map_texts(select_keyed_texts(docs), make_extractor, schema).where(
        size("excerpt") > 0
    )
    excerpts = _materialize_with_ids(excerpts.distinct(), "excerpt_no")

    candidates = (
        excerpts.select("excerpt_no", explode(array_distinct("seeds")).alias("seed"))
        .join(_build_seed_index(items, min_match), "seed")
        .groupBy("excerpt_no", "item_no", "missing")
        .count()
        .where(col("count") * min_match >= col("missing"))
    )
    pairs = null_safe_join(
        null_safe_join(candidates, excerpts, ["excerpt_no"]),
        items.drop("seeds"),
        ["item_no"],
    )
    return (
        _compute_tiles(pairs, min_match)
        .withColumn("covered_tokens", total(col("tiles.tokens")))
        .withColumn("coverage", col("covered_tokens") / col("item_tokens"))
        .where(col("coverage") >= min_coverage)
        .select(
            *DOCUMENT_KEY,
            "item_id",
            "item_tokens",
            "covered_tokens",
            "coverage",
            "tiles",
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, min_match, min_coverage)
    )


def _materialize_with_ids(rows: DataFrame, name: str) -> DataFrame:
    return scratch_table(rows.withColumn(name, monotonically_increasing_id()))


def _group_by_text(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    return to_list_array(values, np.searchsorted(text_indices, np.arange(n_texts + 1)))


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Compute each item's ``tokens``, ``seeds`` and a lower bound on tokens ``needed`` to match."""

    def make_item_tokenizer() -> Converter:
        tokenize = Tokenizer()

        def tokenize_items(texts: pa.Array) -> list[pa.Array]:
            tokens = tokenize(texts)
            seed_starts, seeds = tokens.seeds(min_match)
            return [
                _group_by_text(tokens.hashes, tokens.text_no, len(texts)),
                _group_by_text(seeds, tokens.text_no[seed_starts], len(texts)),
            ]

        return tokenize_items

    texts = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    items = (
        map_texts(
            texts, make_item_tokenizer, "tokens array<bigint>, seeds array<bigint>"
        )
        .where(size("seeds") > 0)
        .withColumn("item_tokens", size("tokens").cast("bigint"))
        .withColumn("needed", floor(col("item_tokens") * min_coverage))
    )
    return _materialize_with_ids(items, "item_no")


def _build_bloom_filter(items: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets three bits of one word."""
    words = np.zeros(min(_WORDS_PER_SEED * seed_count + 1, MAX_FILTER_WORDS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_masks = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(pmod("seed", len(words)).alias("word"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words


def _might_contain(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    bitmasks = np.bitwise_or.reduce(
        [1 << ((seeds >> shift) & 63) for shift in _BIT_SHIFTS]
    )
    return (words[seeds % len(words)] & bitmasks) == bitmasks


def _make_excerpt_extractor(
    bloom_filter: Broadcast, min_match: int, min_tokens: int
) -> Converter:
    """Build a converter that extracts the token spans covered by Bloom filter hits.

    Spans are delimited by ``GAP``. A text with fewer than ``min_tokens`` covered tokens yields an
    empty excerpt.
    """
    tokenize, words = Tokenizer(), bloom_filter.value

    def extract_excerpts(texts: pa.Array) -> list[pa.Array]:
        tokens = tokenize(texts)
        seed_starts, seeds = tokens.seeds(min_match)
        hits = _might_contain(words, seeds)
        covered = np.zeros(len(tokens.hashes), bool)
        covered[seed_starts[hits, None] + np.arange(min_match)] = True
        prev_covered = np.roll(covered, 1) & (np.diff(tokens.text_no, prepend=-1) == 0)
        has_min_tokens = (
            np.bincount(tokens.text_no[covered], minlength=len(texts)) >= min_tokens
        )
        indices = np.flatnonzero(
            (covered | prev_covered) & has_min_tokens[tokens.text_no]
        )
        excerpt = np.where(covered[indices], tokens.hashes[indices], GAP)
        token_arrays = excerpt, tokens.starts[indices], tokens.ends[indices]
        return [
            *(
                _group_by_text(values, tokens.text_no[indices], len(texts))
                for values in token_arrays
            ),
            _group_by_text(seeds[hits], tokens.text_no[seed_starts[hits]], len(texts)),
        ]

    return extract_excerpts


def _build_seed_index(items: DataFrame, min_match: int) -> DataFrame:
    """Build an inverted index with one row per occurrence of a ``seed`` in an item.

    Each occurrence covers ``min_match`` tokens. Common seeds would fan out the join, so they are
    assumed to match and omitted; the other seeds only need to cover the ``missing`` tokens. An item
    that could reach the threshold on common seeds alone keeps all of its seeds.
    """
    seeds = items.select(
        "item_no", "needed", posexplode("seeds").alias("place", "seed")
    )
    flagged_seeds = with_group_aggregates(
        seeds, ["seed"], is_common=count("*") > COMMON_SEED
    )
    common_positions = transform(
        collect_list(when(col("is_common"), col("place"))),
        lambda start: sequence(start, start + (min_match - 1)),
    )
    n_common_tokens = size(array_distinct(flatten(common_positions)))
    can_skip_common = col("granted") < col("needed")
    n_missing_tokens = col("needed") - when(can_skip_common, col("granted")).otherwise(
        0
    )
    return (
        with_group_aggregates(flagged_seeds, ["item_no"], granted=n_common_tokens)
        .where(~(col("is_common") & can_skip_common))
        .select("seed", "item_no", n_missing_tokens.alias("missing"))
    )


def _compute_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    passthrough_cols = [*DOCUMENT_KEY, "item_id", "item_tokens"]
    array_cols = ["tokens", "excerpt", "starts", "ends"]
    schema = StructType(list(pairs.select(passthrough_cols).schema)).add(
        "tiles", DataType.fromDDL(TILES_SCHEMA)
    )
    tiles_type = to_arrow_type(schema["tiles"].dataType)

    def tile_pair(*arrays: pa.ListScalar) -> list[tuple]:
        tokens, excerpt, starts, ends = (array.values.to_numpy() for array in arrays)
        return sorted(
            (starts[position], ends[position + length - 1], item_token, length)
            for item_token, position, length in find_greedy_tiles(
                tokens, excerpt, min_match
            )
        )

    def tile_batches(batches: Batches) -> Batches:
        for batch in batches:
            tiles = list(map(tile_pair, *batch.select(array_cols).columns))
            yield batch.select(passthrough_cols).append_column(
                "tiles", pa.array(tiles, tiles_type)
            )

    # Repartition to avoid skew: spread the pairs of a frequently copied item across all tasks.
    repartitioned = pairs.select(*passthrough_cols, *array_cols).repartition(
        get_shuffle_partitions(pairs.sparkSession)
    )
    return map_batches(repartitioned, tile_batches, schema)
