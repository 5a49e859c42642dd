"""Batch, incremental and cached inference over reviews using the production prompt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.text import text_digest
from insightmill.models import Model, dry_run
from insightmill.operators.extraction import generate_review_insights
from insightmill.operators.inference import register_models
from insightmill.operators.joins import salted_join, near_ids
from insightmill.operators.prompts import Prompt
from insightmill.operators.relational import latest_per_key, limit_rows
from insightmill.operators.reviews import (
    get_latest_reviews,
    enforce_delivery_order,
    project_reviews,
)
from insightmill.plans.inference.insights_table import (
    INSIGHTS_TABLE,
    to_storage_schema,
    get_or_seed_insights_table,
)
from insightmill.plans.model_jobs import model_job
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, files, materialize, read_table
from insightmill.sources.feeds import Feed
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION

# Stored alongside each incremental run's output, so overwriting that data invalidates the bookmark.
_BOOKMARK_PATH = "_covered/reviews"


@model_job(model=dry_run.EXTRACTOR, published=True)
def batch_insights(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
    max_rows: int | None = None,
) -> DataFrame:
    """Run the production prompt on every review row and overwrite `review_insights`.

    Raw replies are stored so reports never need to call the model, and the old table stays readable
    until the new one is complete. `max_rows` limits the input before inference to cap the cost of a
    trial run. The model is also registered as the SQL function `query_model`.
    """
    deliveries = read_deliveries(spark, source)
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, PRODUCTION)
    register_models(spark, model)
    stored = deploy(limit_rows(deliveries, max_rows), prompt, model, output)
    return stored.drop("processed_at", "ingested_at")


@model_job(model=dry_run.EXTRACTOR)
def incremental_insights(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Run daily inference on reviews with no stored insight and return the appended rows.

    Appends to the warehouse's `review_insights`, which is seeded from the input table of the same
    name. Reads only review files added since the last run, unless the insights table or the feed
    has been rewritten in the meantime.
    """
    feed = Feed(spark, source, "reviews")
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, PRODUCTION)
    target = get_or_seed_insights_table(source, output)
    bookmarks = (f"{folder}/{_BOOKMARK_PATH}" for folder in reversed(target.folders()))
    increment = feed.since(
        next(
            (path for path in bookmarks if files.has_success_marker(spark, path)), None
        )
    )
    pending = _unanswered(
        project_reviews(increment.new if increment else feed.rows), target.read()
    )
    appended = target.append(
        to_storage_schema(generate_review_insights(pending, prompt, model))
    )
    feed.save_bookmark(f"{target.folders()[-1]}/{_BOOKMARK_PATH}")
    return appended.drop("processed_at", "ingested_at")


@model_job(model=dry_run.EXTRACTOR)
def cached_insights(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Return an insight for every review, calling the model only on cache misses.

    A cache hit is a reply to identical text from the production prompt version, found in the input
    `review_insights` or in `reply_cache`, which this job appends to. `origin` is "cache", "model",
    or "none" for reviews without text. Failed calls are retried on the next run.
    """
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, PRODUCTION)
    cache = output.table("reply_cache")
    cache_scope = {"prompt_name": F.lit(prompt.name), "model_name": F.lit(model.name)}

    replies = _with_digest(read_table(spark, source, INSIGHTS_TABLE))
    if cache.exists():
        in_scope = (F.col("prompt_name") == prompt.name) & (
            F.col("model_name") == model.name
        )
        replies = replies.unionByName(
            cache.read().filter(in_scope), allowMissingColumns=True
        )
    reusable_replies = replies.filter(
        f"prompt_version = {prompt.version} AND insight IS NOT NULL"
    )
    cached_replies = latest_per_key(
        reusable_replies, ["digest"], ["processed_at", "review_id"]
    )

    feed = read_table(spark, source, "reviews", "new_id", "review", "ingested_at")
    deliveries = _with_digest(feed)
    reviews = materialize(get_latest_reviews(deliveries.drop("review")), "digests")
    cache_misses = (
        reviews.select("digest").distinct().join(cached_replies, "digest", "left_anti")
    )
    texts = (
        deliveries.select("digest", "review")
        .dropDuplicates(["digest"])
        .join(cache_misses, "digest")
    )
    generated = generate_review_insights(materialize(texts, "texts"), prompt, model)
    new_replies = cache.append(generated.drop("review").withColumns(cache_scope))

    all_replies = cached_replies.selectExpr(
        "digest", "'cache' AS origin", "insight"
    ).union(new_replies.selectExpr("digest", "'model'", "insight"))
    insights = salted_join(reviews, all_replies, ["digest"], spread_by=["review_id"])
    return insights.selectExpr(
        "review_id", "coalesce(origin, 'none') AS origin", "insight"
    )


def read_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the full review feed, with columns renamed to match the insights table."""
    return project_reviews(read_table(spark, source, "reviews"))


def deploy(
    deliveries: DataFrame, prompt: Prompt, model: Model, output: Warehouse
) -> DataFrame:
    """Run inference on `deliveries`, overwrite the insights table and return the stored rows."""
    insights = enforce_delivery_order(
        generate_review_insights(deliveries, prompt, model)
    )
    return output.table(INSIGHTS_TABLE).replace(to_storage_schema(insights))


def _unanswered(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest delivery of each review with a non-null ID that is not in `stored`.

    Scans only the ID column of `stored`, and shuffles only the IDs close to an incoming ID.
    """
    processed_ids = (
        near_ids(stored, deliveries, "review_id").select("review_id").distinct()
    )
    valid_deliveries = deliveries.filter("review_id IS NOT NULL")
    latest = latest_per_key(valid_deliveries, ["review_id"], ["ingested_at"])
    return materialize(latest.join(processed_ids, "review_id", "left_anti"), "new")


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", text_digest("review"))
