"""Find and reprocess insights that are missing, unusable or generated by an outdated prompt.

Repairs are written to the warehouse's `review_insights`. Pass `output.over(source)` as the source
to repair that table as is; with any other source, newer insights are synced into the table first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import is_known_sentiment
from insightmill.functions.text import text_digest
from insightmill.functions.times import utc_now
from insightmill.models import Model, dry_run
from insightmill.operators.extraction import run_prompt
from insightmill.operators.joins import salted_join
from insightmill.operators.prompts import prompt_aliases
from insightmill.operators.relational import aggregate
from insightmill.operators.replies import with_sentiment
from insightmill.operators.reviews import get_latest_insights, get_latest_reviews
from insightmill.plans.inference.insights_table import (
    INSIGHTS_TABLE,
    to_storage_schema,
    get_or_seed_insights_table,
    upsert_insights,
)
from insightmill.plans.model_jobs import model_job
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, materialize, read_table
from insightmill.sources.tables import Table
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION


@model_job(model=dry_run.EXTRACTOR)
def redeploy_backfill(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Backfill insights generated by other prompt versions after the production alias changes.

    New replies are upserted into `review_insights`. Returns the latest row per review after the
    backfill, with an outcome of "updated", "failed" (row unchanged) or "kept".
    """
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, PRODUCTION)
    target = _sync_insights_table(source, output)
    is_outdated = (
        f"review IS NOT NULL AND prompt_version IS DISTINCT FROM {prompt.version}"
    )
    latest = get_latest_insights(target.read()).drop("insight")
    pending = materialize(latest.filter(is_outdated), "outdated")
    updates = _to_insight_rows(
        run_prompt(pending, prompt, model).filter("reply IS NOT NULL")
    )
    upsert_insights(target, updates)
    updated_ids = updates.selectExpr("review_id", "'updated' AS outcome")
    return (
        get_latest_insights(target.read())
        .join(updated_ids, "review_id", "left")
        .selectExpr(
            "review_id",
            "insight",
            "prompt_version",
            f"coalesce(outcome, if({is_outdated}, 'failed', 'kept')) AS outcome",
        )
    )


@model_job(model=dry_run.EXTRACTOR)
def retry_failed_insights(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Retry inference for every review whose stored reply has no valid sentiment.

    Repaired rows are upserted into `review_insights`. The rest overwrite `unusable_insights`, with
    an outcome of "no_input", "call_failed" or "unreadable".
    """
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, PRODUCTION)
    target = _sync_insights_table(source, output)
    is_usable = is_known_sentiment("sentiment")
    unusable = (
        with_sentiment(get_latest_insights(target.read()))
        .filter(~is_usable)
        .drop("sentiment")
        .withColumnRenamed("prompt_version", "old_version")
    )
    outcome = (
        F.when(F.isnull("review"), "no_input")
        .when(F.isnull("reply"), "call_failed")
        .when(is_usable, "repaired")
        .otherwise("unreadable")
    )
    calls = with_sentiment(
        run_prompt(materialize(unusable, "unusable"), prompt, model), "reply"
    )
    retries = calls.withColumn("outcome", outcome)
    upsert_insights(target, _to_insight_rows(retries.filter("outcome = 'repaired'")))
    results = retries.selectExpr(
        "review_id",
        "review",
        "outcome",
        "if(outcome = 'repaired', reply, insight) AS insight",
        "if(outcome = 'repaired', prompt_version, old_version) AS prompt_version",
    )
    output.table("unusable_insights").replace(results.filter("outcome != 'repaired'"))
    return results.drop("review")


def insight_backlog(
    spark: SparkSession,
    source: Source,
    *,
    prompt_name: str = INSIGHT_PROMPT,
    output: Warehouse | None = None,
) -> DataFrame:
    """Count reviews by franchise and insight status: missing, edited, failed, outdated or current.

    An insight with no matching review is counted as an orphan.
    """
    aliases = prompt_aliases(PromptRegistry(spark, source, output).alias_log)
    is_production = (F.col("prompt_name") == prompt_name) & (
        F.col("alias_name") == PRODUCTION
    )
    production_version = aliases.filter(is_production).select("prompt_version").scalar()

    digest = {"review": text_digest("review")}
    reviews = get_latest_reviews(
        read_table(spark, source, "reviews").withColumns(digest)
    )
    stored = read_table(spark, source, "review_insights")
    insights = get_latest_insights(
        stored.withColumns({**digest, "failed": F.isnull("insight")})
    )
    join_condition = F.expr("r.review_id = i.review_id")
    joined = reviews.alias("r").join(insights.alias("i"), join_condition, "full")
    statuses = joined.withColumn("production_version", production_version).selectExpr(
        "if(r.review_id IS NULL, i.franchiseid, r.franchiseid) AS franchiseid",
        "if(r.review_id IS NULL, i.review_date, r.review_date) AS review_date",
        """CASE WHEN i.review_id IS NULL THEN 'missing'
                WHEN r.review_id IS NULL THEN 'orphan'
                WHEN r.review IS DISTINCT FROM i.review THEN 'edited'
                WHEN failed THEN 'failed'
                WHEN prompt_version = production_version THEN 'current'
                ELSE 'outdated' END AS status""",
    )
    return aggregate(
        statuses,
        ["franchiseid", "status"],
        "count(*) AS cnt",
        "min(review_date) AS oldest_date",
    )


def _sync_insights_table(source: Source, output: Warehouse) -> Table:
    """Append new or more recent insights from `source` to the insights table and return it."""
    target = output.table(INSIGHTS_TABLE)
    if target.exists() and not output.supplies(source, INSIGHTS_TABLE):
        incoming = read_table(output.spark, source, INSIGHTS_TABLE)
        last_processed = aggregate(
            target.read(), ["review_id"], "max(processed_at) AS held"
        )
        joined = salted_join(
            incoming, last_processed, ["review_id"], spread_by=["processed_at"]
        )
        target.append(
            to_storage_schema(joined.filter("held IS NULL OR held < processed_at"))
        )
    return get_or_seed_insights_table(source, output)


def _to_insight_rows(calls: DataFrame) -> DataFrame:
    """Convert new replies to insight rows, timestamped to supersede the original rows."""
    return calls.withColumns(
        {
            "insight": F.col("reply"),
            "processed_at": F.greatest("processed_at", utc_now()),
        }
    )
