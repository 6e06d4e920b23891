"""Substring deduplication using sliding windows of sentences (based on Raffel et al., 2020).

Every span of a few consecutive sentences is hashed, and spans of short sentences are extended. The
first occurrence of a span in the corpus is kept, and the sentences in later occurrences are
removed. Only hashes are shuffled to find duplicates. Partial aggregation reduces each span to one
row per task, even if it appears in a third of all documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_prepend,
    array_size,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from playmart.llm.documents import DOCUMENT_KEY, select_keyed_texts, apply_findings
from playmart.llm.expressions import (
    WORD_PATTERN,
    let,
    find_all_matches,
    record,
    prefix_sums,
    sanitize_text,
)
from playmart.operators.joins import null_safe_join
from playmart.session import scratch_table

_CLOSING_PUNCTUATION_PATTERN = r"""["')\]”’»」]{0,3}"""

# A sentence ends at a newline, a terminator followed by whitespace, or a full-width terminator. It
# includes trailing whitespace, so concatenating the sentences reproduces the text. A negated
# character class would be equivalent, but Java matches it ten times slower on many threads.
SENTENCE_PATTERN = (
    rf"(?s)(?!\z)(?:[\w ]++|[.!?…](?!{_CLOSING_PUNCTUATION_PATTERN}\s)|(?![.!?…。！？\n]).)*+"
    rf"(?:\S{_CLOSING_PUNCTUATION_PATTERN})?\s*"
)

# A span is identified by two independent hashes, 96 bits in total.
_SPAN_KEY = ["long_hash", "short_hash"]


@dataclass(frozen=True)
class SpanRule:
    """Settings for grouping sentences into spans. Spans are compared by words, ignoring case.

    Attributes:
        sentences: Number of sentences per span, provided they contain enough words.
        min_words: Short phrases repeat by chance, so shorter spans are extended to this many
            words, once forwards and once backwards to cover both ends of a passage.
        long_words: Word count at which fewer sentences also qualify as a span. This catches
            passages that consist of only one or two long sentences.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25


def _fingerprint_sentence(sentence: Column) -> Column:
    return let(
        find_all_matches(lower(sentence), WORD_PATTERN),
        lambda words: record(
            long=xxhash64(words), short=F.hash(words), words=size(words)
        ),
    )


def _span_lengths(word_offsets: Column, first: Column, rule: SpanRule) -> Column:
    """Return the lengths of the spans that start at sentence index ``first``.

    ``word_offsets`` holds the cumulative word count before each sentence and at the end of the
    text. A span is skipped if it is long enough both without its first sentence and without its
    last, because those two shorter spans cover it and repeat wherever it does.
    """

    def is_long_enough(start: Column, length: Column) -> Column:
        n_words = get(word_offsets, start + length) - get(word_offsets, start)
        return n_words >= when(length < rule.sentences, rule.long_words).otherwise(
            rule.min_words
        )

    def is_needed(length: Column) -> Column:
        is_covered = is_long_enough(first, length - 1) & is_long_enough(
            first + 1, length - 1
        )
        return (length == 1) | ~is_covered

    # Only the first sentence of a text can have no words, so no span needs to be longer than this.
    upper_bound = max(rule.sentences, rule.min_words + 1)
    max_length = when(is_needed(lit(rule.sentences + 1)), upper_bound).otherwise(
        rule.sentences
    )
    lengths = sequence(lit(1), least(max_length, size(word_offsets) - 1 - first))
    return F.filter(
        lengths, lambda length: is_needed(length) & is_long_enough(first, length)
    )


def _hash_spans(text: Column, rule: SpanRule) -> Column:
    """Return the hashes, ``first`` sentence index and ``length`` of each span."""

    def build_spans(fingerprints: Column, word_offsets: Column) -> Column:
        def build_span(first: Column, length: Column) -> Column:
            def hash_window(window: Column) -> Column:
                hashes = {"long_hash": xxhash64(window), "short_hash": F.hash(window)}
                return record(**hashes, first=first, length=length)

            return let(F.slice(fingerprints, first + 1, length), hash_window)

        def build_spans_at(_: Column, first: Column) -> Column:
            lengths = _span_lengths(word_offsets, first, rule)
            return transform(lengths, lambda length: build_span(first, length))

        return flatten(transform(fingerprints, build_spans_at))

    def to_spans(fingerprints: Column) -> Column:
        word_offsets = array_prepend(prefix_sums(fingerprints.words), expr("0L"))
        return let(word_offsets, lambda offsets: build_spans(fingerprints, offsets))

    return let(
        transform(find_all_matches(text, SENTENCE_PATTERN), _fingerprint_sentence),
        to_spans,
    )


def find_duplicate_sentences(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return the indices of the ``sentences`` in duplicate spans, for each document that has any.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. All but the
    first are duplicates.
    """
    spans = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, inline(_hash_spans(col("text"), rule))
    )
    spans = scratch_table(spans)
    duplicate_spans = (
        spans.groupBy(_SPAN_KEY)
        .agg(F.min("doc_id").alias("owner"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_owner = col("is_owner")
    # Spans outside the owner document are always removed. Nulling their hashes puts them in one
    # partition per text, so that overlaps are merged before the final shuffle.
    span_window = Window.partitionBy(
        "doc_id", *_SPAN_KEY, when(~is_owner, col("text_hash"))
    )
    rank_in_owner = dense_rank().over(span_window.orderBy("text_hash", "first"))
    sentence_indices = sequence("first", col("first") + col("length") - 1)
    return (
        null_safe_join(spans, duplicate_spans, _SPAN_KEY)
        .withColumn("is_owner", col("doc_id").eqNullSafe(col("owner")))
        .withColumns({name: when(is_owner, col(name)) for name in _SPAN_KEY})
        .withColumn("is_first", is_owner & (rank_in_owner == 1))
        .filter(~col("is_first"))
        .select(*DOCUMENT_KEY, explode(sentence_indices).alias("sentence"))
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_set("sentence")).alias("sentences"))
    )


def _consecutive_ranges(numbers: Column) -> Column:
    """Collapse sorted, distinct numbers into consecutive ranges from ``first`` to ``last``."""

    def find_bounds(step: int) -> Column:
        return F.filter(
            numbers, lambda x, i: ~get(numbers, i + step).eqNullSafe(x + step)
        )

    return zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda first, last: record(first=first, last=last),
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from ``text``, keeping the first occurrence in the corpus.

    Returns all rows and columns of ``docs``, adding or replacing ``removed_sentences`` and
    ``removed_chars``. The first occurrence is the earliest in the document with the smallest
    ``doc_id`` (nulls last). A row is kept even if all of its text is removed.

    Null and empty texts are unchanged, and texts are processed in full. Rows with the same ID and
    text count as one document and get the same result. Different texts with the same ID are
    ordered by hash. Empty input gives empty output.
    """

    def drop_sentences(sentences: Column, removed_indices: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(sentences) - 1), removed_indices
        )
        return array_join(transform(kept_indices, lambda i: sentences[i]), "")

    def build_updates(ranges: Column) -> dict[str, Column]:
        removed_indices = flatten(
            transform(ranges, lambda r: sequence(r.first, r.last))
        )
        new_text = let(
            find_all_matches(sanitize_text(), SENTENCE_PATTERN),
            lambda sentences: drop_sentences(sentences, removed_indices),
        )
        return {
            "text": when(ranges.isNull(), col("text")).otherwise(new_text),
            "removed_sentences": zeroifnull(array_size(removed_indices)).cast("bigint"),
            "removed_chars": when(ranges.isNotNull(), F.length(sanitize_text())),
        }

    removed_chars = zeroifnull(col("removed_chars") - F.length("text")).cast("bigint")
    # A range takes two numbers regardless of its length, so far more findings fit in a broadcast.
    sentence_ranges = _consecutive_ranges(col("sentences")).alias("stretches")
    findings = find_duplicate_sentences(docs, rule).select(
        *DOCUMENT_KEY, sentence_ranges
    )
    return apply_findings(docs, findings, build_updates).withColumn(
        "removed_chars", removed_chars
    )
