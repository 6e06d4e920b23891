"""Arithmetic on ``timestamp_ntz`` columns that does not depend on the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` are avoided because they convert through the
session time zone, which shifts values that fall in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_sub,
    dayofweek,
    expr,
    lit,
    timestamp_add,
    to_date,
    trunc,
)

MICROS_PER_SECOND = 1_000_000
HOUR = 3600 * MICROS_PER_SECOND


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def timestamp_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from e.g. ``2018-11-22`` or ``2018-11-22 18:30:00``."""
    return lit(text).cast("timestamp_ntz")


def within(ts: Column | str, start: str, end: str) -> Column:
    """Check whether ``ts`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (_to_column(ts) >= timestamp_literal(start)) & (
        _to_column(ts) < timestamp_literal(end)
    )


def from_epoch_millis(millis: Column) -> Column:
    return timestamp_add("MILLISECOND", millis, _epoch())


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, _epoch())


def micros_between(start: Column | str, end: Column | str) -> Column:
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return call_function("div", _to_column(end) - _to_column(start), microsecond)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(ts: Column | str) -> Column:
    return micros_between(_epoch(), ts)


def hour_start(ts: Column | str, bucket_hours: int = 1) -> Column:
    """Truncate ``ts`` to the hour, or to a bucket of ``bucket_hours`` hours aligned to midnight."""
    hour = F.hour(ts) - F.hour(ts) % bucket_hours
    return timestamp_add("HOUR", hour, to_date(ts).cast("timestamp_ntz"))


def week_start(ts: Column | str) -> Column:
    """Return the Monday on or before ``ts``."""
    return date_sub(to_date(ts), F.weekday(ts))


def month_start(ts: Column | str) -> Column:
    return trunc(to_date(ts), "month")


def weekday(ts: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(ts) - 1
