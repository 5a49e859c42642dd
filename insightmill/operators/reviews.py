"""Derive the current state of reviews and their stored replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.operators.joins import join_dimension
from insightmill.operators.relational import aggregate, latest_per_key
from insightmill.sources.scratch import materialize


def project_reviews(deliveries: DataFrame) -> DataFrame:
    """Rename the review feed's `new_id` to `review_id`, the name used by downstream tables."""
    return deliveries.withColumnRenamed("new_id", "review_id")


def get_latest_reviews(deliveries: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each review, which reflects any edits."""
    latest = latest_per_key(project_reviews(deliveries), ["review_id"], ["ingested_at"])
    return latest.drop("ingested_at")


def get_latest_insights(insights: DataFrame) -> DataFrame:
    """Return the most recently processed insight for each review."""
    return latest_per_key(insights, ["review_id"], ["processed_at"])


def enforce_delivery_order(
    insights: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Adjust `processed_at` so each review's latest edit across `insights` and `stored` is current.

    Earlier deliveries in `insights` are backdated from the latest delivery's `processed_at` by the
    difference in `ingested_at`.
    """
    ordering_cols = ["review_id", "ingested_at", "processed_at"]
    combined = (
        insights
        if stored is None
        else insights.select(*ordering_cols).union(stored.select(*ordering_cols))
    )
    ingestion_ranges = aggregate(
        combined,
        ["review_id"],
        "min(ingested_at) AS earliest",
        "max(ingested_at) AS latest",
        "max_by(processed_at, ingested_at) AS answered_at",
    )
    edited_reviews = materialize(
        ingestion_ranges.filter("earliest < latest").drop("earliest"), "edited"
    )
    joined = join_dimension(
        insights, edited_reviews, ["review_id"], ["ingested_at"], "left"
    )
    processed_at = F.expr(
        "coalesce(answered_at - (latest - ingested_at), processed_at)"
    )
    return joined.withColumn("processed_at", processed_at).select(*insights.columns)
