"""An exact edit-distance join that avoids comparing all pairs.

Uses the partition filter of Pass-Join (Li, Deng, Wang and Feng, 2011). If a string is split into
``k + 1`` segments, ``k`` edits leave at least one intact and shift it by a bounded offset.
Only strings that share a segment at such an offset are compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    levenshtein,
    lit,
    struct,
    substring,
    xxhash64,
)


def _segment(
    text_col: str,
    length: Column,
    segment_index: Column,
    shift: Column,
    num_segments: int,
) -> Column:
    """Hash a segment of ``text_col``, with bounds computed for ``length`` and offset by ``shift``."""
    start = floor(length * segment_index / num_segments).cast("int")
    end = floor(length * (segment_index + 1) / num_segments).cast("int")
    return xxhash64(
        length, segment_index, substring(text_col, start + shift + 1, end - start)
    )


def _segment_alignments(max_edits: int) -> Column:
    """Enumerate the shifts of an intact segment that the edits before and after it allow."""
    return array(
        [
            struct(
                lit(length_diff).alias("_longer_by"),
                lit(segment_index).alias("_number"),
                lit(shift).alias("_shift"),
            )
            for length_diff in range(-max_edits, max_edits + 1)
            for segment_index in range(max_edits + 1)
            for shift in range(-segment_index, segment_index + 1)
            if abs(length_diff - shift) <= max_edits - segment_index
        ]
    )


def join_within_edits(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs with equal ``keys`` and strings at most ``max_edits`` apart.

    Adds their Levenshtein ``distance`` in code points.
    """
    num_segments = max_edits + 1
    segment_index = col("_number")
    indexed = right.withColumn(
        "_number", explode(lit(list(range(num_segments))))
    ).select(
        *right.columns,
        _segment(
            right_col, F.length(right_col), segment_index, lit(0), num_segments
        ).alias("_segment"),
    )
    right_length = F.length(left_col) - col("_longer_by")
    probes = left.select("*", inline(_segment_alignments(max_edits))).select(
        *left.columns,
        _segment(
            left_col, right_length, segment_index, col("_shift"), num_segments
        ).alias("_segment"),
    )
    return (
        probes.join(indexed, [*keys, "_segment"])
        .drop("_segment")
        .withColumn("distance", levenshtein(left_col, right_col, max_edits))
        .filter(col("distance") >= 0)
        .distinct()
    )
