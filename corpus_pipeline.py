"""Clean and tokenize a document corpus: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.

``CORPUS`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Each
stage takes the session, the previous stage's output and that directory. Stage outputs are
checkpointed as Parquet, so losing an executor only recomputes part of one stage. With
``--work FOLDER``, an interrupted run resumes after its last completed stage.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import byte_bpe, decontamination, quality, secret_scan, simhash
from playmart.llm.corpus import Corpus, repartition_small_scan
from playmart.llm.queries import load_standard_model, token_digests
from playmart.session import build_session, new_scratch_folder
from playmart.warehouse.notes import Journal

log = logging.getLogger("playmart.corpus_pipeline")


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep documents that pass both the fixed quality rules and those learned from the labels."""
    docs = repartition_small_scan(docs)
    return quality.keep_good(
        docs, quality.learn_rules(docs, Corpus(spark, corpus_dir).labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster."""
    return simhash.drop_near_duplicates(repartition_small_scan(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.decontaminate(
        repartition_small_scan(docs), Corpus(spark, corpus_dir).benchmark
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the modified texts."""
    return secret_scan.redact_secrets(
        repartition_small_scan(docs), length_column="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and the decoded text."""
    encoded = byte_bpe.encode(
        repartition_small_scan(docs), load_standard_model(), round_trip=True
    )
    return encoded.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, corpus_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output.

    The first stage drops null, empty and short texts, and the second drops duplicate rows. Texts
    are never truncated, extra columns are preserved until the last stage, and empty input
    produces empty output.

    Stages are checkpointed under ``work_dir``, which defaults to a new directory in shared scratch
    storage. Completed stages are skipped, so use a new directory whenever the corpus changes.

    Raises:
        ValueError: ``work_dir`` contains checkpoints for a different corpus.
    """
    work_dir = work_dir or new_scratch_folder(spark, "pipeline")
    completed_stages = Journal(spark, f"{work_dir}/_stages")
    if (recorded_corpus := completed_stages.latest("corpus", corpus_dir)) != corpus_dir:
        raise ValueError(f"{work_dir} holds the stages of {recorded_corpus}")

    docs = Corpus(spark, corpus_dir).documents
    for name, stage in STAGES:
        if name not in completed_stages:
            # Write each attempt to its own directory so partial output is never read.
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, corpus_dir).write.parquet(f"{work_dir}/{attempt_dir}")
            completed_stages.add(name, corpus=corpus_dir, folder=attempt_dir)
        docs = spark.read.parquet(f"{work_dir}/{completed_stages.note(name)['folder']}")
        log.info("%s kept %d documents", name, docs.count())
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    parser.add_argument(
        "--work", help="shared folder for the stages; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), args.corpus, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
