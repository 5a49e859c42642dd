"""Accuracy metrics computed directly against the golden labels, without judges."""

from pyspark.sql import DataFrame, SparkSession

from insightmill.functions.text import text_digest
from insightmill.operators.joins import join_dimension
from insightmill.operators.relational import (
    aggregate,
    count_by,
    expand_variants,
    latest_per_key,
)
from insightmill.operators.replies import with_sentiment, with_strict_insight
from insightmill.plans.evaluation.judging import read_predictions
from insightmill.sources import Source, read_table
from insightmill.vocabulary import TOPICS


def sentiment_confusion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the sentiment confusion matrix for each run.

    On the diagonal, `share_of_expected` is recall and `share_of_predicted` is precision.
    """
    labels = _read_parsed_predictions(spark, source).selectExpr(
        "run_id", "expectations.sentiment AS expected", "parsed.sentiment AS predicted"
    )
    return count_by(labels, *labels.columns).selectExpr(
        "*",
        "cnt / sum(cnt) OVER (PARTITION BY run_id, expected) AS share_of_expected",
        "cnt / sum(cnt) OVER (PARTITION BY run_id, predicted) AS share_of_predicted",
    )


def topic_precision_recall(spark: SparkSession, source: Source) -> DataFrame:
    """Compute precision, recall and F1 per run and topic."""
    labelled = _read_parsed_predictions(spark, source).filter(
        "expectations.topics IS NOT NULL"
    )
    topic_flags = expand_variants(
        labelled, [{"topic": topic} for topic in TOPICS]
    ).selectExpr(
        "run_id",
        "topic",
        "array_contains(parsed.topics, topic) IS TRUE AS predicted",
        "array_contains(expectations.topics, topic) IS TRUE AS expected",
    )
    return aggregate(
        topic_flags,
        ["run_id", "topic"],
        "count_if(predicted AND expected) AS tp",
        "count_if(predicted AND NOT expected) AS fp",
        "count_if(expected AND NOT predicted) AS fn",
    ).selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS topic_precision",
        "try_divide(tp, tp + fn) AS topic_recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def production_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare production accuracy with evaluation accuracy for each prompt version.

    A gap indicates that production behaviour differs from what was evaluated. Production responses
    are joined to golden examples on exact review text.
    """
    digest = text_digest("review").alias("digest")
    golden = read_table(spark, source, "golden_reviews").filter(
        "expected_sentiment IS NOT NULL"
    )

    insights = read_table(spark, source, "review_insights")
    responses = insights.dropna(subset=["review", "insight", "prompt_version"]).select(
        "*", digest
    )
    deduped = latest_per_key(
        responses, ["digest", "prompt_version"], ["processed_at", "review_id"]
    )
    production_df = deduped.join(
        count_by(golden, digest, "expected_sentiment"), "digest"
    )

    runs = read_table(spark, source, "eval_runs", "run_id", "prompt_version")
    outputs = read_table(spark, source, "eval_outputs").filter("reply IS NOT NULL")
    versioned = join_dimension(outputs, runs, ["run_id"], spread_by=["output_id"])
    latest_outputs = latest_per_key(
        versioned, ["example_id", "prompt_version"], ["output_id"]
    )
    labels = golden.selectExpr("example_id", "expected_sentiment", "1 AS cnt")
    eval_df = latest_outputs.join(labels, "example_id")

    return (
        _accuracy_by_version(production_df, "insight", "shipped")
        .join(
            _accuracy_by_version(eval_df, "reply", "evaluated"),
            "prompt_version",
            "full",
        )
        .fillna(0, ["shipped", "evaluated"])
    )


def _read_parsed_predictions(spark: SparkSession, source: Source) -> DataFrame:
    return with_strict_insight(
        read_predictions(spark, source, "inner").filter("reply IS NOT NULL")
    )


def _accuracy_by_version(df: DataFrame, response_col: str, prefix: str) -> DataFrame:
    """Compute the example count and accuracy per prompt version, weighting each row by `cnt`."""
    return aggregate(
        with_sentiment(df, response_col),
        ["prompt_version"],
        f"sum(cnt) AS {prefix}",
        f"sum(if(sentiment = expected_sentiment, cnt, 0)) / sum(cnt) AS {prefix}_accuracy",
    )
