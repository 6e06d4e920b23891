"""Tests for span deduplication against a single-pass reference that tracks all seen spans."""

import pytest
from pyspark.sql.functions import col

from playmart.llm import queries
from playmart.llm.expressions import find_all_matches
from playmart.llm.sentence_spans import (
    SENTENCE_PATTERN,
    SpanRule,
    remove_repeated_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    disable_broadcast,
    random_text,
    split_words,
    table,
    with_conflicting_columns,
)
from tests.support import holds


def reference_span_removal(docs, rule):
    seen = set()
    for doc_id, sentences in enumerate(docs):
        words, removed = [
            tuple(split_words(sentence.lower())) for sentence in sentences
        ], set()
        for length in range(1, len(words) + 1):
            min_words = rule.min_words if length >= rule.sentences else rule.long_words
            for start in range(len(words) - length + 1):
                span = tuple(words[start : start + length])
                if span in seen and sum(map(len, span)) >= min_words:
                    removed.update(range(start, start + length))
                seen.add(span)
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        yield doc_id, deduped_text, len(removed), sum(
            len(sentences[i]) for i in removed
        )


def random_passage(rng, num_sentences=4):
    return "".join(f"{random_text(rng, 9)}. " for _ in range(num_sentences))


def lines(rng, *word_counts):
    return "".join(f"{random_text(rng, count)}\n" for count in word_counts)


def test_sentence_splitting_is_lossless(spark):
    sentences = [
        " \n",
        "Pi is 3.14 at a.example. ",
        '"Really?!"  ',
        "No stop\n\n",
        "文。",
        "End...",
    ]
    result_df = documents(spark, ["".join(sentences)]).select(
        find_all_matches(col("text"), SENTENCE_PATTERN)
    )
    assert result_df.first()[0] == sentences


@pytest.mark.parametrize(
    "rule", [SpanRule(3, 6, 7), SpanRule(2, 0, 99), SpanRule(1, 4, 0)]
)
def test_keeps_only_first_occurrence_of_each_span(spark, pick, rule):
    sentence_pool = [
        random_text(pick, pick.randrange(1, 6)) + pick.choice(".!?") for _ in range(9)
    ]

    def make_sentence():
        sentence = pick.choice([str.lower, str.title])(pick.choice(sentence_pool))
        return sentence.replace(" ", pick.choice([" ", " \t"])) + pick.choice(
            [" ", "\n"]
        )

    docs = [[make_sentence() for _ in range(pick.randrange(14))] for _ in range(80)]
    with disable_broadcast(spark):
        result_df = remove_repeated_spans(
            documents(spark, list(map("".join, docs))), rule
        )
        assert holds(result_df, *reference_span_removal(docs, rule))


def test_removes_repeated_long_sentence_but_keeps_short_phrases(spark, pick):
    long = f"{random_text(pick, 55)}. "
    short = "Yes. Of course. Thank you. "
    first = random_passage(pick)
    second = random_passage(pick)
    result_df = remove_repeated_spans(
        documents(spark, [long + first + short, short + second + long])
    )
    assert holds(
        result_df.select("doc_id", "text"),
        (0, long + first + short),
        (1, short + second),
    )


def test_removes_entire_repeated_passage_of_short_lines(spark, pick):
    uniform = lines(pick, *[5] * 11)
    uneven = lines(pick, 1, 1, 1, 18, 18, 18, 1, 1, 1)
    prefix = random_passage(pick)
    suffix = random_passage(pick)
    result_df = remove_repeated_spans(
        documents(spark, [uniform, uneven, prefix + uniform + uneven + suffix])
    )
    assert holds(
        result_df.select("doc_id", "text"),
        (0, uniform),
        (1, uneven),
        (2, prefix + suffix),
    )


def test_exact_duplicate_becomes_empty_unless_below_min_words(spark, pick):
    texts = [
        lines(pick, *[1] * 155),
        lines(pick, 2, 2, 2, 50, 2, 2, 2),
        lines(pick, 0, *[1] * 20),
    ]
    short = lines(pick, *[1] * 19)
    result_df = remove_repeated_spans(documents(spark, [*texts, short] * 2))
    assert holds(
        result_df.select("doc_id", "text"),
        *enumerate([*texts, short, "", "", "", short]),
    )


def test_deduplication_of_overlapping_excerpts_matches_reference(spark, pick):
    source = [lines(pick, pick.choice([1, 1, 1, 2, 3, 5, 12, 26])) for _ in range(600)]
    starts = [pick.randrange(len(source)) for _ in range(120)]
    excerpts = [source[start : start + pick.randrange(16)] for start in starts]
    docs = [first + second for first, second in zip(excerpts[::2], excerpts[1::2])]
    result_df = remove_repeated_spans(documents(spark, list(map("".join, docs))))
    assert holds(result_df, *reference_span_removal(docs, SpanRule()))


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, pick):
    shared = random_passage(pick)
    unique = random_passage(pick)
    long = random_passage(pick, 20_000)
    rows = [
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)),
        *[(20, shared, shared)] * 2,
        (21, long + shared + long, long),
        (None, shared, ""),
        (None, unique, unique),
    ]
    ids, texts, expected = zip(*rows)
    result_df = remove_repeated_spans(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    assert holds(
        result_df.select("doc_id", "text"), *zip(ids, expected)
    ) and preserves_conflicting_columns(result_df)
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_keeps_shared_passage_once_across_texts_with_same_id(spark, pick):
    shared = random_passage(pick)
    docs_df = documents(
        spark, [shared + random_passage(pick), shared + random_passage(pick)], [1, 1]
    )
    assert holds(remove_repeated_spans(docs_df).select("removed_sentences"), (0,), (4,))


def test_removes_nearly_all_duplicate_text_and_leaves_most_documents_intact(
    spark, medium_archive
):
    result_df = queries.texts_without_repeats(spark, medium_archive)
    removed_chars = dict(result_df.select("doc_id", "removed_chars").collect())
    first_id_by_text, duplicates = {}, []
    for doc in table(medium_archive, "documents"):
        if first_id_by_text.setdefault(doc["text"], doc["doc_id"]) < doc["doc_id"]:
            duplicates.append(doc)
    assert sum(removed_chars[doc["doc_id"]] for doc in duplicates) > 0.95 * sum(
        doc["n_chars"] for doc in duplicates
    )
    assert sum(map(bool, removed_chars.values())) < 0.25 * len(removed_chars)
