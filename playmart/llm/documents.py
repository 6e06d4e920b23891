"""Helpers for joining per-document findings back to input rows with arbitrary extra columns.

Documents are keyed by ``doc_id`` and a hash of ``text``. Rows that share both count as one
document, while different texts with a null or reused id remain distinct.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from playmart.llm.expressions import record, sanitize_text
from playmart.operators.dimensions import broadcast_if_small

DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), sanitize_text().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until no column of ``df`` starts with it."""
    while any(column.lower().startswith(name) for column in df.columns):
        name += "_"
    return name


def _join_findings(
    docs: DataFrame, findings: DataFrame, how: str
) -> tuple[DataFrame, list[str]]:
    """Join on the document key, broadcasting ``findings`` if small to avoid shuffling the text."""
    prefix = unique_column_name(docs, "found")
    prefixed_cols = [f"{prefix}_{column}" for column in findings.columns]
    doc_id, text_hash = map(col, prefixed_cols[:2])
    join_condition = col("doc_id").eqNullSafe(doc_id) & (xxhash64("text") == text_hash)
    return (
        docs.join(
            broadcast_if_small(findings.toDF(*prefixed_cols)), join_condition, how
        ),
        prefixed_cols,
    )


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is not in ``doc_keys``, unchanged."""
    return _join_findings(docs, doc_keys.select(DOCUMENT_KEY), "left_anti")[0]


def keep_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is in ``doc_keys``, unchanged."""
    return _join_findings(docs, doc_keys.select(DOCUMENT_KEY), "left_semi")[0]


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns derived from each document's finding, which is null if absent.

    ``findings`` must have ``DOCUMENT_KEY`` plus one value column, and at most one row per document.
    """
    joined, prefixed_cols = _join_findings(docs, findings, "left")
    finding_col = prefixed_cols[-1]
    updates = derive_columns(col(finding_col))
    # Compute all updates in a struct first, so none resolves another as a lateral column alias.
    staged = joined.withColumn(finding_col, record(**updates))
    return staged.withColumns({name: col(finding_col)[name] for name in updates}).drop(
        *prefixed_cols
    )
