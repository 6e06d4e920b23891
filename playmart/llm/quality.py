"""Quality filtering with two fixed rules, followed by a decision list learned from labels.

The rules are thresholds on a few ratios, so they can be read, reviewed and pasted into SQL.
They are applied as Spark expressions in a single pass, without a shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from playmart.llm import decision_lists
from playmart.llm.decision_lists import DecisionList
from playmart.llm.expressions import expand_with_pushdown_barrier, sanitize_text
from playmart.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

# Features available to the rules, as (numerator, denominator) count columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}


def _compute_features(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` with the text statistics, ratios and ``base_failed`` flag."""
    counts = expand_with_pushdown_barrier(text_statistics(sanitize_text()))
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return docs.select(*passthrough_cols, counts).withColumns(
        {**ratios, "base_failed": base_failed}
    )


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that predict ``quality`` 0 for documents that pass the fixed rules.

    Up to ``max_examples`` labeled documents are sampled by a hash of ``doc_id``, so training is
    deterministic. Only their ratios and labels are collected to the driver. Labels with nulls or
    no matching document are ignored, and a document with several labels gets the worst one.
    Without both good and bad examples, the decision list is empty and rejects nothing.
    """
    sample_order = xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or(col("quality") == 0).alias("is_bad"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        _compute_features(labeled_docs, "doc_id", "is_bad")
        .filter(~col("base_failed"))
        .orderBy(*sample_order, *RATIOS)
        .limit(max_examples)
        .select("is_bad", *RATIOS)
        .collect()
    )
    is_bad, *ratios = np.array(examples, float).reshape(-1, 1 + len(RATIOS)).T
    return decision_lists.learn_decision_list(
        dict(zip(RATIOS, ratios)), is_bad.astype(bool)
    )


def _apply_rules(
    docs: DataFrame, rules: DecisionList, passthrough_col: Column | str
) -> DataFrame:
    base_passed = ~col("base_failed")
    return (
        _compute_features(docs, passthrough_col)
        .withColumn("rule", when(base_passed, rules.first_match()))
        .withColumn("kept", base_passed & col("rule").isNull())
        .drop(*RATIOS)
    )


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics`` counts and quality check results.

    ``base_failed`` is true if the text has fewer than 50 words, or over half of them are in
    repeats. For other rows, ``rule`` is the first learned rule that rejects the row, and ``kept``
    is true if none does.

    Null or empty text has no words, so it fails. Texts are not truncated. Duplicate rows and null
    ``doc_id`` values are preserved, other columns are ignored, and empty input yields an empty
    result.
    """
    return _apply_rules(docs, rules, "doc_id")


def keep_good(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows of ``docs`` that pass ``judge_quality``, preserving all columns."""
    packed = docs.select("text", struct("*").alias("original"))
    return _apply_rules(packed, rules, "original").filter("kept").select("original.*")
