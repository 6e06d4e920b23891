"""Strict parsing of JSON records, and conversion of their loosely typed values."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from playmart.functions.times import from_epoch_millis

NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999.
MIN_MILLIS = -62_135_596_800_000
MAX_MILLIS = 253_402_300_799_999

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Text that is added to a record for the parser. It is drawn at random, so no record can supply it.
_SENTINEL = uuid.uuid4().hex

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# All up to the next value that is a bare number with a fraction or an exponent, and that number.
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:{STRING_PATTERN}|[^"0123456789-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)
_NUMBER_PARTS_PATTERN = r"\A(?:\+|(-?))(\d*+)\.?(\d*+)(?:[eE](.++))?\z"

# No whole number is written out with more digits than the greatest double has.
_MAX_DIGITS = 309


def is_blank(body: Column) -> Column:
    return ~body.rlike(r"(?U)\S")


def _string_records_schema(names: Sequence[str]) -> ArrayType:
    return ArrayType(StructType([StructField(name, StringType()) for name in names]))


def parse_object(body: Column, keys: Sequence[str]) -> Column:
    """Parse ``body`` for use with ``is_one_object`` and ``values_of``.

    ``from_json`` ignores whatever follows the first value. The body is therefore parsed as the
    first item of an array that ends in a marker, which is reached only if nothing is in between.
    It would also round a bare number with a fraction or an exponent to a double, so those are
    quoted and marked first. Fields are renamed by position, because keys that differ in case are
    different keys.
    """
    exact = regexp_replace(body, _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2"')
    framed = concat(lit("["), exact, lit(f',{{"{_SENTINEL}":""}}]'))
    parsed = from_json(
        framed, _string_records_schema([*keys, _SENTINEL]), _STRICT_JSON_OPTIONS
    )
    return parsed.cast(
        _string_records_schema([*(f"key_{n}" for n in range(len(keys))), "end"])
    )


def is_single_object(parsed: Column) -> Column:
    return (
        get(parsed, 0).isNotNull()
        & get(parsed, 1).end.isNotNull()
        & (size(parsed) == 2)
    )


def extract_values(parsed: Column, keys: Sequence[str]) -> dict[str, Column]:
    """The value of each key given to ``parse_object``, for ``as_sent`` or ``plain_text``."""
    record = get(parsed, 0)
    return {key: record[f"key_{n}"] for n, key in enumerate(keys)}


def raw_text(value: Column) -> Column:
    """A parsed value as text; a number has the digits with which it was sent."""
    return replace(value, lit(_SENTINEL))


def parse_double(text: Column) -> Column:
    """A quoted or bare number as a finite double; null for anything else."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def _normalize_integer_text(number: Column) -> Column:
    """A whole number in a form like ``5.0`` or ``1e3`` as plain digits; null for a fraction.

    The point is moved within the text, so nothing is rounded. Such forms are rare, and the lambda
    keeps this long expression out of the generated code.
    """

    def written_out(text: Column) -> Column:
        parts = (
            regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in range(1, 5)
        )
        sign, whole, fraction, power = parts
        digits = ltrim(concat(whole, fraction), lit("0"))
        exponent = when(power == "", 0).otherwise(power.try_cast("double"))
        length = F.length(digits) - F.length(fraction) + exponent
        is_whole = length.between(F.length(rtrim(digits, lit("0"))), _MAX_DIGITS)
        padded = concat(sign, rpad(digits, length.try_cast("int"), lit("0")))
        return when(digits == "", "0").when(is_whole, padded)

    return transform(array(number), written_out)[0]


def parse_bigint(text: Column) -> Column:
    """A number that is exactly whole, in any notation, as a bigint; null for anything else."""
    is_plain = text.rlike(r"\A[+-]?\d++\z")
    return (
        when(is_plain, text)
        .when(text.rlike(NUMBER_PATTERN), _normalize_integer_text(text))
        .try_cast("bigint")
    )


def plain_text(value: Column) -> Column:
    """Keep text as it is, but write a bare whole number such as ``1540919166796.0`` in digits."""
    digits = when(value.startswith(_SENTINEL), _normalize_integer_text(raw_text(value)))
    return coalesce(digits, raw_text(value))


def parse_number_as(text: Column, data_type: DataType) -> Column:
    """A quoted or bare number as ``data_type``; null if it is no number or does not fit.

    A timestamp is taken from whole epoch milliseconds.
    """
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    number = parse_bigint(text)
    if isinstance(data_type, TimestampNTZType):
        return when(number.between(MIN_MILLIS, MAX_MILLIS), from_epoch_millis(number))
    return number.try_cast(data_type)
