"""Secret detection using three regexes for known formats and randomness tests for the rest.

Keys are random, while identifiers, paths and words have structure. Every long run of key
characters is a candidate and is tested in its inferred encoding. Candidates that show structure
are discarded; the rest are reported as ``random``. All of this runs as Spark expressions.

Across billions of tests, many keys would look structured by chance, so the false discovery rate
(FDR) is controlled over the whole corpus. This bounds the expected fraction of discarded
candidates that are actually random. Each combination of encoding and power-of-two length bucket
is a separate test family, so that the many short identifiers do not determine the threshold for
long keys. The tests gain power with length, and the FDR is halved with each length bucket.

One pass over the corpus calibrates a threshold for each family. After that, detection depends
only on each row's text, so finding and masking secrets needs no join or shuffle at any scale.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    inline,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract,
    rtrim,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from playmart.llm import randomness
from playmart.llm.documents import DOCUMENT_KEY, select_keyed_texts, unique_column_name
from playmart.llm.expressions import (
    expand_with_pushdown_barrier,
    extract_spans,
    let,
    find_all_matches,
    record,
    prefix_sums,
    sanitize_text,
)
from playmart.llm.randomness import Thresholds


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must be at the end of the match.
    """

    pattern: str
    group: int = 0
    min_length: int = 0


MIN_RANDOM_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.02
MASK = "[SECRET]"

RANDOM_KIND = "random"

# Credential assignments, cloud access key IDs, long hex strings, and candidates for the
# randomness tests. Spans with the same start offset are listed in this order.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{14,}"),
    "hex": SecretPattern(r"[0-9a-f]{16,}"),
    RANDOM_KIND: SecretPattern(rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM_LENGTH},}}={{0,2}}"),
}
PATTERN_KINDS = tuple(kind for kind in SECRET_PATTERNS if kind != RANDOM_KIND)


def _find_pattern_matches(
    text: Column, rule: SecretPattern, with_names: bool
) -> Column:
    """Return ``start``, ``end`` and ``secret`` for each match whose secret meets ``min_length``."""

    def locate_match(match: Column, end: Column) -> Column:
        def build_span(value: Column) -> Column:
            span_text = match if with_names else value
            return record(start=end - length(span_text), end=end, secret=value)

        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return let(secret, build_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        deltas = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        spans = zip_with(matches, prefix_sums(deltas), locate_match)
        valid_spans = F.filter(
            spans, lambda span: length(span.secret) >= rule.min_length
        )
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return let(find_all_matches(text, rule.pattern), locate_matches)


def _score_randomness(candidate: Column) -> Column:
    """Score a candidate for randomness. Its ``p_value`` is null if no ``encoding`` matches."""
    length_bucket = floor(log2(length(candidate))) - int(math.log2(MIN_RANDOM_LENGTH))

    def score_token(token: Column, encoding: Column) -> Column:
        p_value = randomness.combined(randomness.run_randomness_tests(token, encoding))
        return record(
            encoding=encoding,
            doublings=length_bucket,
            family=concat_ws(":", encoding, length_bucket),
            p_value=when(encoding.isNotNull(), p_value),
        )

    def infer_encoding_and_score(token: Column) -> Column:
        return let(
            randomness.infer_encoding(token),
            lambda encoding: score_token(token, encoding),
        )

    return let(rtrim(candidate, lit("=")), infer_encoding_and_score)


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Thresholds:
    """Compute the thresholds for classifying a candidate as structured, using all of ``docs``.

    With eight encodings and texts under 2 GiB, there are at most 216 families. Rows with the same
    ID and text count once. Without candidates there are no thresholds, so nothing is discarded
    as structured.
    """
    candidates = posexplode(
        find_all_matches(col("text"), SECRET_PATTERNS[RANDOM_KIND].pattern)
    ).alias("number", "run")
    test_results = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, candidates)
        .select(
            *DOCUMENT_KEY,
            "number",
            expand_with_pushdown_barrier(_score_randomness(col("run"))),
        )
        .dropna(subset="encoding")
        .distinct()
        .withColumn("rate", false_discovery_rate / F.pow(2, "doublings"))
    )
    return randomness.compute_fdr_thresholds(test_results)


def detect_secret_spans(
    text: Column, thresholds: Thresholds, with_names: bool = False
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret, sorted by start and then kind.

    Offsets are zero-based code point positions, and the end is exclusive. For an assignment, the
    span covers the value; ``with_names`` extends it to the whole match, including the credential
    name. Spans of different kinds may overlap. ``random`` spans also include their ``encoding``
    and combined ``p_value``. A null text has no secrets.
    """
    null_score = lit(None).cast("struct<encoding:string,p_value:double>")

    def build_entry(kind: str, match: Column, score: Column) -> Column:
        fields = {"kind": lit(kind), "start": match.start, "end": match.end}
        span = record(**fields, encoding=score.encoding, p_value=score.p_value)
        return record(
            start=match.start, kind_no=lit([*SECRET_PATTERNS].index(kind)), span=span
        )

    def keep_if_random(match: Column, score: Column) -> Column:
        is_structured = randomness.is_significant(
            score.p_value, score.family, thresholds
        )
        return when(
            score.encoding.isNotNull() & ~is_structured,
            build_entry(RANDOM_KIND, match, score),
        )

    def classify_match(kind: str, match: Column) -> Column:
        if kind != RANDOM_KIND:
            return build_entry(kind, match, null_score)
        return let(
            _score_randomness(match.secret), lambda score: keep_if_random(match, score)
        )

    def scan_for_kind(clean_text: Column, kind: str) -> Column:
        matches = _find_pattern_matches(clean_text, SECRET_PATTERNS[kind], with_names)
        return transform(matches, lambda match: classify_match(kind, match))

    def find_sorted_spans(clean_text: Column) -> Column:
        entries = concat(*(scan_for_kind(clean_text, kind) for kind in SECRET_PATTERNS))
        return sort_array(F.filter(entries, lambda entry: entry.isNotNull())).span

    return let(sanitize_text(text), find_sorted_spans)


def _secrets_column(
    docs: DataFrame, thresholds: Thresholds | None, with_names: bool = False
) -> Column:
    thresholds = calibrate_thresholds(docs) if thresholds is None else thresholds
    return detect_secret_spans(col("text"), thresholds, with_names)


def find_secrets(docs: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """Return one row per ``with_secrets`` span, with its ``doc_id`` but not the secret value."""
    return docs.select("doc_id", inline(_secrets_column(docs, thresholds)))


def with_secrets(
    docs: DataFrame, thresholds: Thresholds | None = None, with_names: bool = False
) -> DataFrame:
    """Add a ``secrets`` column containing the spans from ``detect_secret_spans``.

    ``thresholds`` defaults to ``calibrate_thresholds(docs)``. With thresholds from an earlier
    corpus, ``docs`` is read only once and may be a streaming DataFrame.

    All rows and columns are preserved, except that an existing ``secrets`` column is replaced.
    Null and empty texts have no spans, and texts are not truncated. Duplicate rows get the same
    spans and count once for FDR control. ``doc_id`` may be null. Empty input gives empty output.
    """
    return docs.withColumn("secrets", _secrets_column(docs, thresholds, with_names))


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each group of overlapping or adjacent spans in ``text`` with a single ``mask``.

    With starts and ends sorted independently, unmasked gaps occur exactly where a start is
    greater than the previous end.
    """
    gaps = zip_with(
        array_prepend(sort_array(spans.end), expr("0L")),
        array_append(sort_array(spans.start), length(text).cast("bigint")),
        lambda start, end: record(start=start, end=end),
    )
    unmasked_spans = F.filter(
        gaps,
        lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == size(spans)),
    )
    return array_join(extract_spans(text, unmasked_spans), mask)


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    thresholds: Thresholds | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Mask the spans ``with_secrets`` finds in ``text`` and update ``length_column``, if present.

    Rows without secrets are unchanged, including those with null text.
    """

    def mask_if_found(spans: Column) -> Column:
        return when(size(spans) > 0, mask_spans(sanitize_text(), spans, mask))

    redacted_col = unique_column_name(docs, "redacted")
    updates = {"text": coalesce(redacted_col, "text")}
    if length_column in docs.columns:
        updates[length_column] = coalesce(length(redacted_col), length_column)
    new_text = expand_with_pushdown_barrier(
        record(**{redacted_col: let(_secrets_column(docs, thresholds), mask_if_found)})
    )
    return docs.select("*", new_text).withColumns(updates).drop(redacted_col)
