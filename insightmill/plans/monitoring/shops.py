"""Report customer sentiment and improvement hints per shop."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import is_known_sentiment
from insightmill.functions.times import week_start
from insightmill.operators.joins import salted_join
from insightmill.operators.relational import (
    aggregate,
    count_by,
    share_of_total,
    top_n_per_group,
)
from insightmill.operators.replies import with_hint, with_sentiment
from insightmill.operators.reviews import get_latest_insights
from insightmill.sources import Source, materialize, read_table

# Sketch counters allocated for each hint that could reach `min_share`.
_COUNTERS_PER_FREQUENT_HINT = 50
# Per-task sketches are first merged into this many buckets to avoid a single-task bottleneck.
_MERGE_BUCKETS = 512


def franchise_sentiment_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Report each shop's sentiment percentages alongside the chain-wide percentages."""
    counts = count_by(
        with_sentiment(_read_latest_insights(spark, source)), "franchiseid", "sentiment"
    )
    # Wrap sentiment in a struct to make the join key null-safe.
    shop_counts = materialize(counts, "shops").withColumn(
        "label", F.struct("sentiment")
    )
    chain_shares = share_of_total(aggregate(shop_counts, ["label"], "sum(cnt) AS cnt"))
    return salted_join(
        share_of_total(shop_counts, within=["franchiseid"]),
        chain_shares.selectExpr("label", "pct AS chain_pct"),
        key=["label"],
        spread_by=["franchiseid"],
    ).drop("label")


def franchise_negative_alerts(
    spark: SparkSession, source: Source, *, min_reviews: int = 10, z_limit: float = 3.0
) -> DataFrame:
    """Flag weeks when a shop's negative review share has a high z-score against all other shops."""
    insights = _read_latest_insights(spark, source).dropna(
        subset=["franchiseid", "review_date"]
    )
    shop_counts = aggregate(
        with_sentiment(insights).filter(is_known_sentiment("sentiment")),
        ["franchiseid", week_start("review_date").alias("week_start")],
        "count(*) AS cnt",
        "count_if(sentiment = 'negative') AS negatives",
    )
    shop_counts = materialize(shop_counts, "shops")
    total_exprs = ("sum(cnt) AS all_cnt", "sum(negatives) AS all_negatives")
    chain_counts = aggregate(shop_counts, ["week_start"], *total_exprs)
    scored = salted_join(
        shop_counts, chain_counts, ["week_start"], spread_by=["franchiseid"]
    ).selectExpr(
        *shop_counts.columns,
        "try_divide(all_negatives - negatives, all_cnt - cnt) AS others_share",
        """round(try_divide(negatives - cnt * others_share,
                            sqrt(cnt * others_share * (1 - others_share))), 9) AS z_score""",
    )
    is_outlier = (F.col("cnt") >= min_reviews) & (F.col("z_score") > z_limit)
    return scored.withColumn("flagged", F.coalesce(is_outlier, F.lit(False)))


def top_improvement_hints(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return the `count` most frequent improvement hints for each shop."""
    hint_counts = aggregate(
        with_hint(_read_latest_insights(spark, source)).filter("hint IS NOT NULL"),
        ["franchiseid", "hint"],
        "count(*) AS cnt",
        "max(review_date) AS last_date",
    )
    top_hints = top_n_per_group(
        hint_counts, ["franchiseid"], [F.desc("cnt"), "hint"], count, "place"
    )
    return top_hints.select("franchiseid", "place", "hint", "cnt", "last_date")


def approx_frequent_hints(
    spark: SparkSession, source: Source, *, min_share: float = 0.01
) -> DataFrame:
    """Find hints that account for at least `min_share` of all hints, with approximate counts.

    Each task emits one fixed-size frequent-items sketch, so the long tail of hints is never
    shuffled. The count error is below `0.1 * min_share * total`, so a threshold of
    `0.75 * min_share` includes every frequent hint and excludes any below `0.5 * min_share`.
    """
    insights = read_table(spark, source, "review_insights", "insight")
    sketch_size = math.ceil(_COUNTERS_PER_FREQUENT_HINT / min_share)
    sketches = aggregate(
        with_hint(insights).filter("hint IS NOT NULL"),
        [(F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")],
        f"approx_top_k(hint, {sketch_size}, {sketch_size}) AS top",
        "count(*) AS total",
    )
    buckets = materialize(sketches, "lanes")
    partial_counts = buckets.selectExpr("inline(top) AS (hint, est_count)")
    return (
        aggregate(partial_counts, ["hint"], "sum(est_count) AS est_count")
        .withColumn("total", buckets.agg(F.sum("total")).scalar())
        .filter(F.col("est_count") >= 0.75 * min_share * F.col("total"))
    )


def _read_latest_insights(spark: SparkSession, source: Source) -> DataFrame:
    columns = ("review_id", "franchiseid", "review_date", "insight", "processed_at")
    return get_latest_insights(read_table(spark, source, "review_insights", *columns))
