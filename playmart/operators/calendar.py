"""Date helpers that jobs use to decide which partitions to process."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from heapq import nlargest
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

MAX_RANGES = 8


def distinct_dates(df: DataFrame, day: Column | str) -> list[date]:
    """Return a column's distinct non-null dates, sorted. Date cardinality bounds the collect."""
    return sorted(value for (value,) in df.select(day).distinct().collect() if value)


def expand_dates(days: Iterable[date], margin_days: int) -> list[date]:
    """Return the sorted dates within ``margin_days`` of any date in ``days``."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]


def is_on_dates(ts_col: str, days: Sequence[date]) -> Column:
    """Build a predicate for whether ``ts_col`` falls on one of ``days``, which must be sorted.

    The ``IN`` list gives the exact result. A few range predicates, which exclude the largest gaps
    between dates, also let Parquet scans skip row groups.
    """
    if not days:
        return lit(False)
    gaps = nlargest(MAX_RANGES - 1, pairwise(days), key=lambda gap: gap[1] - gap[0])
    bounds = [
        days[0],
        days[-1],
        *(day for gap in gaps if (gap[1] - gap[0]).days > 1 for day in gap),
    ]
    range_filter = " OR ".join(
        f"`{ts_col}` >= TIMESTAMP_NTZ '{start}' AND `{ts_col}` <= TIMESTAMP_NTZ '{end} 23:59:59.999999'"
        for start, end in batched(sorted(bounds), 2)
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"({range_filter}) AND to_date(`{ts_col}`) IN ({date_literals})")


def week_of(day: date) -> str:
    """Return the Monday on or before ``day``, formatted as a weekly partition value."""
    return str(day - timedelta(days=day.weekday()))
