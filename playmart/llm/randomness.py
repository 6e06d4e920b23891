"""Tests of whether a string could have been drawn at random from its alphabet, as expressions.

Each test gives the chance that a random string looks at least as structured as this one.
"""

import math
from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    cbrt,
    col,
    desc,
    exp,
    floor,
    greatest,
    lit,
    log10,
    map_from_arrays,
    position,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from playmart.llm.expressions import let, record, total

# The alphabets in which keys are written, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Numbers, and words or paths whose letters are all of one case after the first, encode nothing.
_NOT_ENCODED_PATTERN = (
    r"\A(?:[^A-Za-z]*+|[^a-z\d]*+|(?:(?<![A-Za-z])[A-Z]|[^A-Z\d])*+)\z"
)

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^A-Za-z]")

# P-values are rounded up to a grade: one of twenty steps per power of ten, down to 1e-20.
_BINS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20

# The least significant grade of each family of tests that has one.
Thresholds = Mapping[str, int]

# The coefficients of formula 26.2.17 in Abramowitz and Stegun, highest power first.
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)


def normal_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``."""

    def tail(z: Column) -> Column:
        step = 1 / (1 + _TAIL_SCALE * F.abs(z))
        series = reduce(
            lambda so_far, term: (so_far + term) * step, _TAIL_POLYNOMIAL, lit(0.0)
        )
        beyond = exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
        return let(beyond, lambda chance: when(z >= 0, chance).otherwise(1 - chance))

    return let(z, tail)


def chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """The chance of a greater ``statistic``, by the cube root rule of Wilson and Hilferty."""
    variance = 2 / (9 * freedom)
    return normal_tail((cbrt(statistic / freedom) - 1 + variance) / sqrt(variance))


def infer_encoding(token: Column) -> Column:
    """The name of the smallest alphabet that holds ``token``; null for words and numbers."""
    encoding = when(token.rlike(_NOT_ENCODED_PATTERN), lit(None))
    for name, alphabet in ALPHABETS.items():
        encoding = encoding.when(token.rlike(rf"\A[{alphabet}]++\z"), name)
    return encoding


def _symbol_uniformity_p_value(codes: Column, symbols: Column) -> Column:
    """Pearson's test that all symbols of the alphabet are equally frequent."""
    length = size(codes).cast("bigint")
    counts = transform(
        array_distinct(codes), lambda code: length - size(array_remove(codes, code))
    )
    squares = total(transform(counts, lambda count: count * count))
    return chi_squared_tail(squares / length * symbols - length, symbols - 1)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """The same on small letters, capitals and the rest, which has power even in short strings."""

    def deviation(kind: str) -> Column:
        expected = (
            regexp_count(alphabet, lit(kind)) / F.length(alphabet) * F.length(token)
        )
        return try_divide(F.pow(regexp_count(token, lit(kind)) - expected, 2), expected)

    def tail(deviations: Column) -> Column:
        statistic = aggregate(deviations, lit(0.0), lambda so_far, term: so_far + term)
        return chi_squared_tail(statistic, size(deviations) - 1)

    terms = array(*map(deviation, _CHARACTER_CLASSES))
    return let(F.filter(terms, lambda term: term.isNotNull()), tail)


def _autocorrelation_p_value(scores: Column) -> Column:
    """A two-sided test that neighbouring ``scores``, of mean 0 and variance 1, are unrelated."""
    pairs = size(scores) - 1
    products = zip_with(
        F.slice(scores, 1, pairs), F.slice(scores, 2, pairs), lambda a, b: a * b
    )
    joint = aggregate(products, lit(0.0), lambda so_far, product: so_far + product)
    return 2 * normal_tail(F.abs(joint) / sqrt(greatest(pairs, lit(1))))


def _runs_p_value(codes: Column, symbols: Column) -> Column:
    """The test of the number of runs above and below the middle of the alphabet."""
    sides = transform(codes, lambda code: when(2 * code < symbols, -1.0).otherwise(1.0))
    return let(sides, _autocorrelation_p_value)


def _serial_correlation_p_value(codes: Column, symbols: Column) -> Column:
    mean = (symbols - 1) / 2
    deviation = sqrt((symbols * symbols - 1) / 12)
    return let(
        transform(codes, lambda code: (code - mean) / deviation),
        _autocorrelation_p_value,
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """The p-values ``symbols``, ``classes``, ``runs`` and ``serial`` of a token in an encoding."""
    alphabets = map_from_arrays(lit([*ALPHABETS]), lit([*ALPHABETS.values()]))

    def tests(alphabet: Column, codes: Column) -> Column:
        symbols = F.length(alphabet)
        return record(
            symbols=_symbol_uniformity_p_value(codes, symbols),
            classes=_class_uniformity_p_value(token, alphabet),
            runs=_runs_p_value(codes, symbols),
            serial=_serial_correlation_p_value(codes, symbols),
        )

    def in_alphabet(alphabet: Column) -> Column:
        codes = transform(
            split(token, ""), lambda symbol: position(symbol, alphabet) - 1
        )
        return when(
            alphabet.isNotNull(), let(codes, lambda coded: tests(alphabet, coded))
        )

    return let(alphabets[encoding], in_alphabet)


def combined(tests: Column) -> Column:
    """One p-value for a ``battery``, by Simes's rule, which allows for tests that overlap."""

    def simes(found: Column) -> Column:
        rising = sort_array(
            array(found.symbols, found.classes, found.runs, found.serial)
        )
        return array_min(transform(rising, lambda p, place: 4 * p / (place + 1)))

    return let(tests, simes)


def _p_value_bin(p_value: Column) -> Column:
    return floor(-log10(greatest(p_value, lit(_MIN_P_VALUE))) * _BINS_PER_DECADE)


def compute_fdr_thresholds(tested: DataFrame) -> Thresholds:
    """Where each ``family`` begins to take a ``p_value`` as significant, at its ``rate``.

    This is the false-discovery procedure of Benjamini and Hochberg (1995). It runs on counts per
    grade of p-value, so a family of any size is never sorted. Rounding up to a grade keeps the
    guarantee. The families must be few, as one number for each is collected.
    """
    whole_family = Window.partitionBy("family")
    rank = F.sum("count").over(whole_family.orderBy(desc("grade")))
    thresholds = (
        tested.groupBy("family", "rate", _p_value_bin(col("p_value")).alias("grade"))
        .count()
        .withColumn("allowed", col("rate") * rank / F.sum("count").over(whole_family))
        .filter(F.pow(10, -col("grade") / _BINS_PER_DECADE) <= col("allowed"))
        .groupBy("family")
        .agg(F.min("grade"))
    )
    return dict(thresholds.collect())


def is_significant(p_value: Column, family: Column, thresholds: Thresholds) -> Column:
    """Whether ``p_value`` is significant. In a family without a threshold, none is."""
    if not thresholds:
        return lit(False)
    least_grade = map_from_arrays(lit([*thresholds]), lit([*thresholds.values()]))[
        family
    ]
    return (_p_value_bin(p_value) >= least_grade).eqNullSafe(True)
