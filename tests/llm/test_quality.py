from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from insightmill.llm import jobs
from insightmill.llm.corpus import is_held_out, read_corpus
from insightmill.llm.decision_list import Condition, Rule, first_match, learn_rules
from insightmill.llm.quality import (
    evaluate_quality,
    drop_low_quality,
    learn_quality_rules,
)
from tests.llm.corpora import (
    create_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_texts,
    split_words,
    write_corpus,
)
from tests.support import to_multiset


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_statistics_match_brute_force(spark, sample_docs, tmp_path):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    boundary_texts = [
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 1), ""),
    ]
    rows = with_edge_case_texts(sample_docs) + list(
        enumerate(boundary_texts, start=5000)
    )
    result = jobs.document_quality(
        spark, write_corpus(tmp_path, documents=rows, labels=[])
    )
    expected = [(row[0], *reference_statistics(row[1])) for row in rows]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert to_multiset(result.drop("rule")) == to_multiset(
        (*row, not row[-1]) for row in expected
    )


def test_learned_rules_predict_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels.filter(~is_held_out(3)))
    )
    held_out_df = evaluated_df.filter("NOT base_failed").join(
        labels.filter(is_held_out(3)), "doc_id"
    )
    outcomes = Counter((row.quality, row.kept) for row in held_out_df.collect())
    assert set(outcomes) == {(0, False), (1, True)}


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)

    def generate_dataset():
        features = dict(zip("abcd", rng.random((4, 6000))))
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    features, labels = generate_dataset()
    rules = learn_rules(features, labels ^ (rng.random(len(labels)) < 0.03))
    test_features, labels = generate_dataset()
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == labels
    ).mean() > 0.99
    assert len(rules) <= 5


@pytest.mark.parametrize("marked", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_constant_features(marked):
    assert learn_rules({"a": np.ones(len(marked))}, np.array(marked, bool)) == []


def test_first_match_returns_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 1), Condition("x", False, 2))),
        Rule((Condition("x", True, 0),)),
    ]
    matches = spark.range(4).select(first_match(rules, {"x": F.col("id")})).collect()
    assert [row[0] for row in matches] == [None, "x > 0", "x > 1 AND x <= 2", "x > 0"]


def test_filter_preserves_passing_rows_and_tolerates_invalid_labels(spark):
    good = [(n, generate_text(n, 60 + n)) for n in range(12)]
    # Synthetic low-quality documents with symbols between the words.
    low_quality = [
        (100 + n, generate_text(n, 60 + n).replace(" ", "## ")) for n in range(12)
    ]
    extra = [good[0], (None, generate_text("x", 70))]
    docs = with_conflicting_columns(
        create_df(spark, "documents", good + low_quality + extra + [(50, None)])
    )
    labels = [(n, 1) for n, _ in good] + [(n, 0) for n, _ in low_quality[:6]]
    labels += [(None, 0), (1, None), (100, 1), (777, 0)]
    filtered_df = drop_low_quality(
        docs, learn_quality_rules(docs, create_df(spark, "labels", labels))
    )
    assert to_multiset(filtered_df) == to_multiset(
        with_conflicting_columns(create_df(spark, "documents", good + extra))
    )
