"""Tests that evaluate the trained models on held-out data."""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from statistics import mean, median

import pytest

from insightmill import jobs
from insightmill.plans.learning.classifiers import predict_sentiment, predict_topics
from insightmill.sources import read_table
from insightmill.vocabulary import SENTIMENTS
from tests.odd_tables import START, reply
from tests.support import HINT_COUNTS_SQL, to_multiset, query_duckdb, write_tables


def read_golden_reviews(spark, folder):
    return read_table(spark, folder, "golden_reviews").filter("review IS NOT NULL")


def test_sentiment_model_beats_majority_baseline_and_reloads(spark, sample_dir, output):
    result = jobs.sentiment_classifier(spark, sample_dir, output=output)
    labelled = [row for row in result.collect() if row.expected_sentiment in SENTIMENTS]
    baseline = max(Counter(row.expected_sentiment for row in labelled).values()) / len(
        labelled
    )
    assert (
        mean(row.predicted == row.expected_sentiment for row in labelled)
        >= baseline + 0.3
    )
    model = output.table("sentiment_model").read()
    rescored_df = predict_sentiment(
        read_golden_reviews(spark, sample_dir).repartition(5), model, ["example_id"]
    )
    assert sorted(rescored_df.collect()) == sorted(
        result.drop("expected_sentiment").collect()
    )


def test_topic_model_meets_f1_threshold_and_reloads(spark, sample_dir, output):
    result = jobs.topic_classifier(spark, sample_dir, output=output)
    confusion = Counter((row.expected, row.predicted) for row in result.collect())
    f1_numerator = 2 * confusion[True, True]
    assert (
        f1_numerator / (f1_numerator + confusion[True, False] + confusion[False, True])
        >= 0.85
    )
    model = output.table("topic_model").read()
    rescored_df = predict_topics(
        read_golden_reviews(spark, sample_dir), model, ["example_id"]
    )
    assert sorted(rescored_df.collect()) == sorted(result.drop("expected").collect())


def test_classifiers_handle_edge_cases_and_score_duplicates_identically(spark, odd_dir):
    golden_df = read_golden_reviews(spark, odd_dir).select("example_id", "review")
    num_examples = golden_df.count()
    num_distinct_texts = golden_df.select("review").distinct().count()
    sentiments = (
        jobs.sentiment_classifier(spark, odd_dir)
        .join(golden_df, "example_id")
        .collect()
    )
    assert len(sentiments) == num_examples
    assert (
        len({(row.review, row.predicted, row.confidence) for row in sentiments})
        == num_distinct_texts
    )
    assert all(
        row.predicted in SENTIMENTS and 0.33 < row.confidence <= 1 for row in sentiments
    )
    topics = (
        jobs.topic_classifier(spark, odd_dir).join(golden_df, "example_id").collect()
    )
    assert (
        len({(row.review, row.topic, row.score) for row in topics})
        == 4 * num_distinct_texts
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in topics
    )
    expected_sql = """SELECT example_id, topic,
                         CASE WHEN len(expected_topics) > 0
                              THEN list_contains(expected_topics, topic) END
                  FROM golden_reviews, known_topics WHERE review IS NOT NULL"""
    assert to_multiset(row[:3] for row in topics) == to_multiset(
        query_duckdb(odd_dir, expected_sql)
    )


def test_golden_texts_are_excluded_from_training(spark, tmp_path):
    labelled_texts = [("leak", "negative"), ("nice", "positive"), ("good", "positive")]
    folder = write_tables(
        tmp_path,
        review_insights=[
            (i, 1, None, text, reply(s), 1, START)
            for i, (text, s) in enumerate(labelled_texts)
        ],
        golden_reviews=[(1, "leak", "negative", [])],
    )
    assert jobs.sentiment_classifier(spark, folder).first().predicted == "positive"


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_clustering_groups_similar_hints(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = jobs.cluster_improvement_hints(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query_duckdb(folder, HINT_COUNTS_SQL)
    )
    cluster_sizes = Counter(row.cluster_id for row in rows)
    assert set(cluster_sizes) <= set(range(8))
    for cluster_id in cluster_sizes:
        members = [row for row in rows if row.cluster_id == cluster_id]
        most_frequent = min(members, key=lambda row: (-row.mentions, row.hint))
        assert {row.theme for row in members} == {most_frequent.hint}
    if tables == "sample_dir":
        assert len(cluster_sizes) >= 4 and max(cluster_sizes.values()) <= 0.7 * len(
            rows
        )
        trigrams = [
            ({r.hint[i : i + 3] for i in range(len(r.hint) - 2)}, r.cluster_id)
            for r in rows
        ]
        similarities = {True: [], False: []}
        for (a, a_cluster), (b, b_cluster) in combinations(trigrams, 2):
            similarities[a_cluster == b_cluster].append(len(a & b) / max(1, len(a | b)))
        assert mean(similarities[True]) >= 3 * mean(similarities[False])


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_latency_is_predicted_for_held_out_calls(spark, request, tables):
    folder = request.getfixturevalue(tables)
    calls = query_duckdb(
        folder,
        """SELECT span_id, latency_ms, started_at > max(started_at) OVER () - INTERVAL 14 DAYS
           FROM traced_calls WHERE error_code IS NULL AND model_name IS NOT NULL
            AND input_tokens + output_tokens + latency_ms IS NOT NULL""",
    )
    rows = jobs.latency_regression(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        call[:2] for call in calls if call[2]
    )
    assert all(0 <= row.predicted_ms < float("inf") for row in rows)
    if tables == "sample_dir":
        train_median = median(latency for _, latency, is_test in calls if not is_test)
        baseline_mae = mean(abs(row.latency_ms - train_median) for row in rows)
        assert (
            mean(abs(row.latency_ms - row.predicted_ms) for row in rows)
            <= 0.6 * baseline_mae
        )


def test_latency_regression_fits_on_training_set_only_and_handles_unseen_model(
    spark, tmp_path
):
    def make_span(span_id, model, day, tokens, latency):
        started_at = START + timedelta(days=day)
        metadata = (span_id, 1, None, "chat", "llm", model, None, 1)
        return (*metadata, started_at, latency, "", "", 50, tokens, None)

    training = [
        make_span(i, "known", 0, i % 10, 100 + 20 * (i % 10)) for i in range(40)
    ]
    held_out = [
        make_span(100, "known", 30, 5, 99_999),
        make_span(101, "new", 30, 7, 99_999),
    ]
    result = jobs.latency_regression(
        spark, write_tables(tmp_path, trace_spans=training + held_out)
    )
    predicted = {row.span_id: row.predicted_ms for row in result.collect()}
    assert predicted == pytest.approx({100: 200, 101: 240}, rel=1e-4)
