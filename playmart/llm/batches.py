"""Helpers for processing text with Python functions in size-bounded Arrow batches."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 2**18

Batches = Iterator[pa.RecordBatch]
Converter = Callable[[pa.Array], Sequence[pa.Array]]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` with this package pickled by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, make_converter: Callable[[], Converter], output_ddl: str
) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the columns in ``output_ddl``.

    Each task creates one converter and passes it about ``BATCH_BYTES`` of complete texts at a
    time, so memory usage scales with the longest text rather than the row count.
    """
    schema = StructType(
        df.drop("text").schema.fields + StructType.fromDDL(output_ddl).fields
    )
    column_names = schema.names

    def convert_batches(batches: Batches) -> Batches:
        convert = make_converter()
        for batch in _split_batches(batches):
            passthrough_cols = batch.drop_columns("text").columns
            yield pa.RecordBatch.from_arrays(
                [*passthrough_cols, *convert(batch["text"])], column_names
            )

    return map_batches(df, convert_batches, schema)


def _split_batches(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BATCH_BYTES
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
