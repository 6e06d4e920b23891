"""Queries that run the document operators on an entire corpus folder with default settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from playmart.llm import byte_bpe, quality, secret_scan, simhash
from playmart.llm.corpus import Corpus, repartition_small_scan
from playmart.llm.decontamination import find_contamination
from playmart.llm.license_catalog import load_common_licenses
from playmart.llm.licenses import scan_licenses
from playmart.llm.sentence_spans import remove_repeated_spans
from playmart.operators.joins import alias_columns

RANK_FILE = "byte_bpe_50k.tiktoken"


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(Corpus(spark, folder).documents)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical digest, full-text license match and line-level notices."""
    matches = scan_licenses(_read_documents(spark, folder), load_common_licenses(spark))
    is_full_text = col("line_no") == 0
    license_id = col("license_id")
    return matches.groupBy("doc_id").agg(
        F.min(when(is_full_text, col("digest"))).alias("digest"),
        F.min(when(is_full_text, license_id)).alias("license_id"),
        sort_array(collect_set(when(~is_full_text, license_id))).alias("notices"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents covering at least half of a benchmark item, in any order, with the tiles."""
    leaks = find_contamination(
        _read_documents(spark, folder), Corpus(spark, folder).benchmark
    )
    return leaks.drop("text_hash")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = _read_documents(spark, folder)
    verdicts = quality.judge_quality(
        docs, quality.learn_rules(docs, Corpus(spark, folder).labels)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen sentence spans from each document and report what was removed."""
    return remove_repeated_spans(
        _read_documents(spark, folder).select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, folder))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with a summary of pattern matches.

    Spans cover the full match, so an assignment's span starts at the credential name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.with_secrets(
        _read_documents(spark, folder), with_names=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def load_standard_model(tokenizer_dir: str | None = None) -> bytes:
    """Load the model from ``RANK_FILE`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_bpe.serialize_model(byte_bpe.read_ranks(f"{folder}/{RANK_FILE}"))


def token_digests() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and ``decoded``."""
    return alias_columns(
        n_tokens=size("token_ids").cast("bigint"),
        ids_sha256=sha2(array_join(col("token_ids").cast("array<string>"), " "), 256),
        decoded_sha256=sha2("decoded", 256),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for verifying both steps."""
    model = load_standard_model(tokenizer_dir)
    encoded = byte_bpe.encode(_read_documents(spark, folder), model, round_trip=True)
    return encoded.select("doc_id", *token_digests())
