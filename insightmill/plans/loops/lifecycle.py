"""End-to-end operational lifecycle of the insights table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import sanitize_sentiment
from insightmill.models import Model, dry_run
from insightmill.operators.relational import latest_per_key
from insightmill.operators.reviews import get_latest_insights
from insightmill.plans.evaluation.runs import CANDIDATE_RUN, resolve_run_prompts
from insightmill.plans.inference.deployment import (
    deploy,
    incremental_insights,
    read_deliveries,
)
from insightmill.plans.inference.insights_table import INSIGHTS_TABLE
from insightmill.plans.inference.repair import redeploy_backfill, retry_failed_insights
from insightmill.plans.model_jobs import model_job
from insightmill.plans.monitoring.dashboard import write_reports
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION, SENTIMENTS, UNUSABLE


@model_job(model=dry_run.EXTRACTOR)
def insights_table_lifecycle(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Run a daily load, a retry, a staging promotion and a redeployment on `review_insights`.

    After each stage, `sentiment_shares` and `topic_counts` are rebuilt from the latest row per
    review. Returns one row per stage with review counts by sentiment. If a stage fails, the table
    keeps the state written by the previous stage.
    """
    registry = PromptRegistry(spark, source, output)
    staging = resolve_run_prompts(registry, prompt_name)[CANDIDATE_RUN]
    raw_reviews = read_deliveries(spark, source)
    options = {"model": model, "output": output, "prompt_name": prompt_name}
    reports = []

    incremental_insights(spark, source, **options)
    reports.append(_summarize_stage("daily", output))

    retry_failed_insights(spark, output.over(source), **options)
    reports.append(_summarize_stage("retry", output))

    registry.set_alias(prompt_name, PRODUCTION, staging.version)
    redeploy_backfill(spark, output.over(source), **options)
    reports.append(_summarize_stage("switch", output))

    deploy(
        latest_per_key(raw_reviews, ["review_id"], ["ingested_at"]),
        staging,
        model,
        output,
    )
    reports.append(_summarize_stage("deploy", output))
    return reduce(DataFrame.union, reports)


def _summarize_stage(stage: str, output: Warehouse) -> DataFrame:
    shares = write_reports(
        get_latest_insights(output.table(INSIGHTS_TABLE).read()), output
    )
    counts = (
        F.zeroifnull(
            F.sum(F.when(sanitize_sentiment("sentiment") == name, shares.cnt))
        ).alias(name)
        for name in (*SENTIMENTS, UNUSABLE)
    )
    return shares.agg(F.lit(stage).alias("stage"), *counts)
