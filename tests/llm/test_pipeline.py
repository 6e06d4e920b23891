"""Test the effect of each corpus pipeline stage. The corpus and its password are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from playmart.llm import byte_bpe
from playmart.llm.corpus import Corpus
from playmart.llm.queries import load_standard_model
from playmart.session import scratch_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, holds

GOOD, SHOUTING = range(10), range(10, 16)
COPY, LEAK, WITH_SECRET, LONG = range(16, 20)


@pytest.fixture
def texts(pick):
    good = [random_text(pick, pick.randrange(60, 300)) for _ in GOOD]
    uppercase = [random_text(pick, pick.randrange(60, 300)).upper() for _ in SHOUTING]
    with_secret = f"{random_text(pick, 70)} password = 'made-up-for-a-test' end"
    special_cases = [
        good[0].replace(" ", "  "),
        random_text(pick, 90),
        with_secret,
        random_text(pick, 50_000),
    ]
    return [*good, *uppercase, *special_cases, *EDGE_CASE_TEXTS]


def write_corpus(spark, corpus_dir, docs, texts):
    labels = [(doc_id, int(doc_id in GOOD)) for doc_id in range(SHOUTING[-1])]
    tables = {
        "documents": with_conflicting_columns(docs).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", [(0, texts[LEAK][100:300])]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path, texts):
    docs = documents(spark, [*texts, texts[1]], [*range(len(texts)), 1])
    corpus_dir = write_corpus(spark, tmp_path, docs, texts)
    results = [Corpus(spark, corpus_dir).documents]
    for _, stage in corpus_pipeline.STAGES:
        results.append(scratch_table(stage(spark, results[-1], corpus_dir)))

    ids_by_stage = [
        sorted(row.doc_id for row in df.select("doc_id").collect())
        for df in results[1:]
    ]
    final_ids = [*GOOD, WITH_SECRET, LONG]
    assert ids_by_stage == [
        sorted([*final_ids, 1, COPY, LEAK]),
        sorted([*final_ids, LEAK]),
        final_ids,
        final_ids,
        final_ids,
    ]
    assert all(
        df.dtypes == results[0].dtypes and preserves_conflicting_columns(df)
        for df in results[1:-1]
    )
    assert results[-2].filter("n_chars != length(text)").isEmpty()
    expected = [
        (doc_id, texts[doc_id].replace("made-up-for-a-test", "[SECRET]").encode())
        for doc_id in final_ids
    ]
    assert holds(byte_bpe.decode(results[-1], load_standard_model()), *expected)


def test_empty_corpus_produces_empty_output(spark, tmp_path, texts):
    corpus_dir = write_corpus(spark, tmp_path, documents(spark, []), texts)
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = str(tmp_path / "corpus")
    work_dir = str(tmp_path / "work")
    started_stages = []
    documents(spark, ["a", "b", "c"]).write.parquet(f"{corpus_dir}/documents.parquet")

    def make_filter_stage(name, condition):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    first = make_filter_stage("first", "doc_id > 0")
    failing = make_filter_stage("second", "1 / (doc_id - 2) < 0")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first, failing])
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, corpus_dir, work_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first, make_filter_stage("second", "doc_id < 2")]
    )
    assert holds(corpus_pipeline.run(spark, corpus_dir, work_dir), (1, "b"))
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), work_dir)
