"""Test quality statistics against a Python reference, and learned rules against held-out labels."""

from collections import Counter

import numpy as np
import pytest

from playmart.llm import decision_lists, quality, queries
from playmart.llm.corpus import Corpus, repartition_small_scan
from playmart.llm.decision_lists import Condition, DecisionList, Rule
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    has_python_udf,
    split_words,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, holds

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_rejection_rules(*conditions):
    return DecisionList(
        tuple(Rule((Condition(*condition),), 0, 0) for condition in conditions)
    )


def test_statistics_match_reference_on_edge_case_and_long_texts(spark, pick):
    fragments = ["a", "b", "ab", "#", "😀", " ", " ", " ", "\n", "\r\n", " "]
    texts = [
        "".join(pick.choices(fragments, k=pick.randrange(300))) for _ in range(200)
    ]
    passage = random_text(pick, 25)
    texts += [
        *EDGE_CASE_TEXTS,
        "x x x",
        "x x x x",
        random_text(pick, 200_000),
        "spam " * 100_000,
    ]
    texts += [
        f"{passage} {random_text(pick, n_filler_words)} {passage}"
        for n_filler_words in (49, 50)
    ]
    actual = quality.judge_quality(
        with_conflicting_columns(documents(spark, texts)), DecisionList()
    )
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert holds(actual.select("doc_id", *BASE_COLUMNS), *expected)
    assert not has_python_udf(actual)


@pytest.mark.parametrize("noise", [0, 0.05])
def test_recovers_conjunctions_from_synthetic_data(noise):
    rng = np.random.default_rng(5)

    def make_dataset():
        features = dict(zip("abcd", rng.random((4, 4000))))
        return features, (features["a"] > 0.6) & (features["b"] <= 0.3) | (
            features["c"] > 0.9
        )

    (features, is_bad), (held_out, held_out_labels) = make_dataset(), make_dataset()
    rules = decision_lists.learn_decision_list(
        features, is_bad ^ (rng.random(4000) < noise)
    ).rules
    rule_masks = [
        np.all([condition.holds(held_out) for condition in rule.conditions], axis=0)
        for rule in rules
    ]
    assert (np.any(rule_masks, axis=0) == held_out_labels).mean() > 0.985
    assert sorted(len(rule.conditions) for rule in rules[:2]) == [1, 2]


@pytest.mark.parametrize("is_bad", [[], [True] * 6, [False] * 6, [True, False] * 3])
def test_learns_no_rules_from_constant_features(is_bad):
    features = {"same": np.ones(len(is_bad))}
    assert (
        decision_lists.learn_decision_list(features, np.array(is_bad, bool))
        == DecisionList()
    )


def test_reports_first_matching_rule(spark, pick):
    clean = random_text(pick, 80)
    texts = [
        clean,
        clean.upper(),
        clean.upper().replace(" ", " # "),
        "SHORT",
        clean,
        clean,
    ]
    docs = with_conflicting_columns(documents(spark, texts, [0, 1, 2, 3, None, None]))
    rules = make_rejection_rules(
        ("symbol_share", True, 0.1), ("capital_share", True, 0.5)
    )
    assert holds(
        quality.judge_quality(docs, rules).select("doc_id", "kept", "rule"),
        (1, False, "capital_share > 0.5"),
        (2, False, "symbol_share > 0.1"),
        (3, False, None),
        *((doc_id, True, None) for doc_id in (0, None, None)),
    )
    filtered_docs = quality.keep_good(docs, rules)
    assert filtered_docs.columns == docs.columns and preserves_conflicting_columns(
        filtered_docs
    )
    assert holds(filtered_docs.select("doc_id"), (0,), (None,), (None,))


def test_handles_edge_case_labels_and_respects_max_examples(spark, pick):
    texts = [random_text(pick, 60) for _ in range(20)] + [
        random_text(pick, 60).upper() for _ in range(20)
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    rows = (
        [(n, 1) for n in range(40)]
        + [(n, 0) for n in range(20, 50)]
        + [(None, 0), (0, None)]
    )
    labels = with_conflicting_columns(make_df(spark, "doc_id long, quality int", rows))
    (rule,) = quality.learn_rules(docs, labels).rules
    assert (str(rule), rule.covered, rule.bad) == ("capital_share > 0.5", 20, 20)
    assert (
        quality.learn_rules(docs.union(docs), labels, max_examples=12).rules[0].covered
        < 12
    )
    assert quality.learn_rules(docs, labels.limit(0)) == DecisionList()
    assert quality.keep_good(
        docs.limit(0), quality.learn_rules(docs.limit(0), labels)
    ).isEmpty()


def test_rules_generalize_to_held_out_documents(spark, large_archive):
    corpus = Corpus(spark, large_archive)
    docs = repartition_small_scan(corpus.documents)
    rules = quality.learn_rules(docs, corpus.labels.filter("doc_id % 2 = 0"))
    held_out = corpus.labels.filter("doc_id % 2 = 1")
    predictions = quality.judge_quality(docs.join(held_out, "doc_id"), rules).filter(
        "NOT base_failed"
    )
    confusion_matrix = to_multiset(
        predictions.join(held_out, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.03 * confusion_matrix[0, False]


def test_computes_statistics_for_all_corpus_documents(spark, medium_archive):
    actual = queries.quality_verdicts(spark, medium_archive)
    docs = table(medium_archive, "documents")
    expected = [(doc["doc_id"], *reference_statistics(doc["text"])) for doc in docs]
    assert holds(actual.select("doc_id", *BASE_COLUMNS), *expected)
    assert actual.filter("base_failed AND kept").isEmpty()
