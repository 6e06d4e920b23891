"""Readers for a corpus: a folder of Parquet tables holding documents and related data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.session import planned_bytes

_ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Corpus:
    """Reads the tables stored at ``<folder>/<name>.parquet``.

    Attributes:
        documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
        labels: ``doc_id`` and ``quality`` (0 means bad) for a subset of the documents.
        benchmark: ``item_id`` and ``text`` of the test items to exclude from training.
        conversations: ``conv_id``, ``turn``, ``role`` and ``text``.
        pages: ``page_id``, ``url`` and ``html``.
    """

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    documents = property(lambda self: self._read("documents"))
    labels = property(lambda self: self._read("labels"))
    benchmark = property(lambda self: self._read("benchmark"))
    conversations = property(lambda self: self._read("conversations"))
    pages = property(lambda self: self._read("pages"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files that Spark cannot split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        planned_bytes(df) <= _ROW_GROUP_BYTES
        and 2 * len(df.inputFiles()) <= parallelism
    )
    return df.repartition(parallelism) if is_small_scan else df
