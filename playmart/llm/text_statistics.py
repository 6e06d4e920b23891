"""Per-row text statistics, computed with Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from playmart.llm.expressions import WORD_PATTERN, let, find_all_matches, record

REPEAT_WINDOW = 3

_COUNTED_CHARACTERS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}


def text_statistics(text: Column) -> Column:
    """Return a struct of exact counts over the full ``text``, which must not be null.

    * ``n_words``, ``n_distinct_words`` and ``word_chars`` (the number of code points in words).
    * ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_punctuation``: characters in each class.
    * ``n_lines``: lines containing a word. ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by repeated trigrams, including the first occurrence.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(array_join(words, "")),
            **{
                name: size(find_all_matches(text, pattern))
                for name, pattern in _COUNTED_CHARACTERS.items()
            },
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return record(**{name: count.cast("bigint") for name, count in counts.items()})

    def compute_statistics(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        tokenized = record(words=find_all_matches(text, WORD_PATTERN), lines=lines)
        return let(
            tokenized, lambda parts: build_counts(text, parts.words, parts.lines)
        )

    return let(text, compute_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Candidates are prefiltered by hash, because sorting numbers is far cheaper than sorting text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return record(text=concat_ws(" ", *get_ngram(start)), start=start)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    candidates = _keep_duplicates(
        transform(starts, pack_hash_and_start), lambda packed: shiftright(packed, 32)
    )
    duplicates = _keep_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram.text
    )
    positions = transform(
        duplicates.start, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    n_repeated = size(array_distinct(flatten(positions)))
    return when(size(words) > REPEAT_WINDOW, n_repeated).otherwise(0)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``items`` whose ``key`` is not unique. Items must sort by ``key`` first."""

    def is_duplicate(sorted_items: Column, item: Column, i: Column) -> Column:
        prev_key, next_key = (key(get(sorted_items, i + offset)) for offset in (-1, 1))
        return (key(item) == prev_key) | (key(item) == next_key)

    return let(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, lambda item, i: is_duplicate(sorted_items, item, i)
        ),
    )
