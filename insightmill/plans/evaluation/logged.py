"""Evaluation of predictions logged as traces, without rerunning inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.json_text import json_string, parse_json_members
from insightmill.functions.text import text_digest
from insightmill.operators.joins import join_dimension, salted_join
from insightmill.operators.judges import STANDARD_JUDGES, apply_judges
from insightmill.operators.relational import latest_per_key
from insightmill.operators.verdicts import pass_rate, with_passed
from insightmill.sources import Source, Warehouse, materialize, read_table
from insightmill.vocabulary import SCHEMA_JUDGE


def evaluate_logged_traces(
    spark: SparkSession, source: Source, *, output: Warehouse | None = None
) -> DataFrame:
    """Score every traced prediction and report pass rates per model, prompt version and judge.

    Every prediction with a response is checked for schema compliance. Sentiment and topics are
    scored only for reviews in the golden set. Overwrites `trace_verdicts`, where each verdict
    includes a `trace_id` that links failures to their traces.
    """
    output = output or Warehouse.scratch(spark)
    predictions = materialize(
        _extract_predictions(read_table(spark, source, "trace_spans")), "predictions"
    )
    labels = materialize(
        _get_latest_labels(read_table(spark, source, "golden_reviews")), "labels"
    )
    eval_records = join_dimension(predictions, labels, ["digest"], ["span_id"], "left")
    key_cols = ["trace_id", "span_id", "example_id", "answered_by", "prompt_version"]
    verdicts = (
        apply_judges(eval_records, STANDARD_JUDGES, key_cols)
        .filter((F.col("judge") == SCHEMA_JUDGE) | F.isnotnull("example_id"))
        .select(*key_cols, "judge", "verdict")
        .withColumnRenamed("answered_by", "model_name")
    )
    group_cols = ["model_name", "prompt_version", "judge"]
    rates = pass_rate(
        with_passed(output.table("trace_verdicts").replace(verdicts)), group_cols
    )
    return rates.select(*group_cols, "n_scored", "pass_rate")


def _extract_predictions(spans: DataFrame) -> DataFrame:
    """Return root spans that have a response, with the review digest and latest model call."""
    review = json_string(parse_json_members("request", ["review"])["review"])
    root_spans = (
        spans.filter(
            "span_type = 'chain' AND parent_span_id IS NULL AND response IS NOT NULL"
        )
        .select("trace_id", "span_id", text_digest(review).alias("digest"), "response")
        .withColumnRenamed("response", "reply")
        .distinct()
    )
    latest_calls = latest_per_key(
        spans.filter("span_type = 'llm'"), ["trace_id"], ["started_at", "span_id"]
    ).selectExpr("trace_id", "model_name AS answered_by", "prompt_version")
    return salted_join(root_spans, latest_calls, ["trace_id"], spread_by=["span_id"])


def _get_latest_labels(golden: DataFrame) -> DataFrame:
    """Return the labels of the example with the highest `example_id` for each review text."""
    labelled = golden.filter("review IS NOT NULL").select(
        text_digest("review").alias("digest"),
        "example_id",
        F.expr(
            "(expected_sentiment AS sentiment, expected_topics AS topics) AS expectations"
        ),
    )
    return latest_per_key(labelled, ["digest"], ["example_id"])
