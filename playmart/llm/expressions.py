"""Shared column expressions for strings and arrays. Offsets are in code points."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    expr,
    get,
    greatest,
    inline,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    transform,
    zeroifnull,
)

from playmart.operators.joins import alias_columns

# A word is a run of characters other than ASCII whitespace (U+0020 and U+0009 to U+000D).
WORD_PATTERN = r"\S+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def record(**fields: Column) -> Column:
    return struct(*alias_columns(**fields))


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(numbers, expr("0L"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so a single pass would be quadratic. Instead, this makes
    O(log n) passes, each doubling the range that every sum covers (Hillis and Steele, 1986).
    """

    def scan_step(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def scan(values: Column) -> Column:
        last_step = log2(greatest(size(values) - 1, lit(1)) + 0.5).cast("int")
        return aggregate(sequence(lit(0), last_step), values, scan_step)

    return let(numbers.cast("array<bigint>"), scan)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a column's expression at every use, even inside an array function's
    lambda, where it is re-evaluated for each element. Lambda arguments are never inlined.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def expand_with_pushdown_barrier(struct_col: Column) -> Column:
    """Expand a struct into columns that downstream filters will not recompute.

    Predicate pushdown duplicates the expressions a filter references, but stops at a generator.
    """
    return inline(array(struct_col))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring of ``text`` for each zero-based span ``[start, end)``.

    Each UTF-8 substring scans from the start of the text, so extracting many is quadratic. With
    fixed-width UTF-32, the cost of each depends only on its own length.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(utf32, 4 * span.start + 1, 4 * (span.end - span.start))
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )
