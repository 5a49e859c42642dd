"""Prompt development jobs: preview reviews, call the model and inspect traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import INSIGHT_FIELDS
from insightmill.functions.json_text import is_json
from insightmill.functions.templates import concat_prompt
from insightmill.functions.text import text_preview
from insightmill.models import Model, dry_run
from insightmill.operators.calls import get_model_calls
from insightmill.operators.extraction import (
    run_prompt,
    extract_insights,
    build_inference_traces,
    parse_replies,
    render_review_prompt,
)
from insightmill.operators.inference import complete, register_models, spread_calls
from insightmill.operators.relational import limit_rows
from insightmill.operators.reviews import get_latest_reviews, project_reviews
from insightmill.operators.waves import infer_in_batches
from insightmill.plans.model_jobs import model_job
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION

BASELINE_URI = f"prompts:/{INSIGHT_PROMPT}/1"


def review_preview(
    spark: SparkSession, source: Source, *, count: int = 50
) -> DataFrame:
    """Return the first `count` reviews with truncated text. The selection is deterministic."""
    deliveries = project_reviews(read_table(spark, source, "reviews"))
    first_reviews = limit_rows(deliveries, count, ["review_id", "ingested_at"])
    preview = text_preview("review").alias("preview")
    return first_reviews.select("review_id", "franchiseid", "review_date", preview)


@model_job(model=dry_run.EXTRACTOR)
def extract_insights_traced(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_uri: str = BASELINE_URI,
) -> DataFrame:
    """Extract an insight from the latest version of each review and trace each call.

    `prompt_uri` may reference a version or an alias. Overwrites `extractions` and appends to
    `trace_spans`. Missing text, failed calls and invalid replies are reported in `error_code`.
    """
    prompt = PromptRegistry(spark, source, output).load(prompt_uri)
    replies = run_prompt(_read_latest_reviews(spark, source), prompt, model)
    stored = output.table("extractions").replace(replies.drop("prompt"))
    calls = stored.withColumn("prompt", render_review_prompt(prompt))
    output.table("trace_spans").append(
        build_inference_traces(calls, model, ["review_id"])
    )
    return parse_replies(calls).select(
        "review_id", "prompt", "reply", *INSIGHT_FIELDS, "error_code"
    )


@model_job(model=dry_run.EXTRACTOR)
def extract_with_alias(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Extract typed insights from the latest version of each review using the prompt at `alias`.

    Reassigning the alias switches prompts without changing the job. Overwrites `typed_insights`.
    """
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, alias)
    insights = extract_insights(_read_latest_reviews(spark, source), prompt, model)
    typed_insights = insights.select(
        "review_id", "prompt_version", *INSIGHT_FIELDS, "error_code"
    )
    return output.table("typed_insights").replace(typed_insights)


@model_job(model=dry_run.BUSY_EXTRACTOR)
def complete_prompts(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
) -> DataFrame:
    """Replay every logged prompt against a model, using its retry policy and concurrency limit.

    Overwrites `completions`, which also records token usage, latency and errors for each attempt.
    """
    spans = read_table(spark, source, "trace_spans", "span_id", "span_type", "request")
    calls = complete(get_model_calls(spans), F.col("request"), model)
    stored = output.table("completions").replace(
        calls.select("span_id", "reply", "attempts")
    )
    return stored.selectExpr(
        "span_id",
        "reply",
        "size(attempts) AS attempts",
        "reply IS NULL AND size(attempts) > 0 AS failed",
    )


@model_job(model=dry_run.EXTRACTOR)
def sql_model_query(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Use SQL to find reviews that the model classifies as negative with the production prompt.

    The model stays registered, so later statements in the session can call `query_model` too.
    """
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, PRODUCTION)
    register_models(spark, model)
    reviews = get_latest_reviews(read_table(spark, source, "reviews")).filter(
        "review IS NOT NULL"
    )
    prompt_sql, prompt_params = concat_prompt(prompt.template, review="review")

    def infer_batch(batch: DataFrame) -> DataFrame:
        statement = (
            f"SELECT *, query_model(:model, {prompt_sql}) AS insight FROM {{reviews}}"
        )
        params = {"model": model.name, **prompt_params}
        return spark.sql(statement, params, reviews=spread_calls(batch, model))

    negative_reviews = spark.sql(
        """
        SELECT review_id, franchiseid, insight FROM {answered}
        WHERE from_json(insight, 'sentiment STRING').sentiment = 'negative'
        """,
        answered=infer_in_batches(
            reviews, [render_review_prompt(prompt)], model, infer_batch
        ),
    )
    return negative_reviews.filter(is_json("insight"))


def _read_latest_reviews(spark: SparkSession, source: Source) -> DataFrame:
    return get_latest_reviews(
        read_table(spark, source, "reviews", "new_id", "review", "ingested_at")
    )
