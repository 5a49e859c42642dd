"""Dashboard metrics, computed from stored replies without calling a model."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightmill.functions.insights import is_known_sentiment
from insightmill.operators.relational import count_by, share_of_total, sort_by_count
from insightmill.operators.replies import (
    explode_topics,
    insight_fields,
    with_sentiment,
    with_topics,
)

Direction = Literal["lower", "higher"]

# The direction in which each monitored metric degrades.
DEGRADATION_DIRECTIONS: Mapping[str, Direction] = {
    "valid_share": "lower",
    "negative_share": "higher",
}
LOOKBACK_DAYS = 7
TOLERANCE = 0.1

_DIRECTION_SIGNS = {"lower": -1, "higher": 1}


def sentiment_distribution(insights: DataFrame) -> DataFrame:
    """Return count and percentage per sentiment, largest first, including null and unknown values."""
    counts = count_by(with_sentiment(insights), "sentiment")
    return sort_by_count(share_of_total(counts), "sentiment")


def topic_distribution(insights: DataFrame) -> DataFrame:
    """Count mentions per topic, largest first, including duplicates and unknown topics."""
    return sort_by_count(
        count_by(explode_topics(with_topics(insights)), "topic"), "topic"
    )


def label_counts(insights: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count sentiments and topics in one parse, as rows of `group_cols`, metric, label and cnt."""
    labels = insight_fields(insights).selectExpr(
        *group_cols,
        "posexplode(concat(array(sentiment), coalesce(topics, array()))) AS (position, label)"
    )
    metric = F.expr("if(position = 0, 'sentiment', 'topic') AS metric")
    return count_by(labels, *group_cols, metric, "label")


def daily_metrics(insights: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return cnt and pct for each sentiment and topic label, per review_date and `group_cols`."""
    counts = label_counts(insights, ["review_date", *group_cols])
    return share_of_total(counts, within=["review_date", *group_cols, "metric"])


def daily_quality(insights: DataFrame) -> DataFrame:
    """Return the shares of replies with a known and with a negative sentiment per review_date."""
    daily_stats = (
        with_sentiment(insights.filter("review_date IS NOT NULL"))
        .groupBy("review_date")
        .agg(
            F.count("*").alias("cnt"),
            (F.count_if(is_known_sentiment("sentiment")) / F.count("*")).alias(
                "valid_share"
            ),
            F.expr("count_if(sentiment = 'negative') / count(*) AS negative_share"),
        )
    )
    shares = daily_stats.unpivot(
        ["review_date", "cnt"], list(DEGRADATION_DIRECTIONS), "metric", "share"
    )
    return shares.select("review_date", "metric", "cnt", "share")


def detect_degradation(
    shares: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    tolerance: float = TOLERANCE,
    worse_when: Mapping[str, Direction] = DEGRADATION_DIRECTIONS,
) -> DataFrame:
    """Add `baseline`, a metric's mean share over the prior `lookback_days`, and a `degraded` flag.

    `shares` must have one row per review_date and metric. Metrics missing from `worse_when` and
    days without a baseline are never flagged.
    """
    if lookback_days < 1:
        raise ValueError("lookback_days must be at least 1")
    lookback_window = (
        Window.partitionBy("metric")
        .orderBy(F.unix_date("review_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = shares.withColumn("baseline", F.avg("share").over(lookback_window))
    return with_baseline.withColumn("degraded", is_degraded(tolerance, worse_when))


def is_degraded(
    tolerance: float = TOLERANCE,
    worse_when: Mapping[str, Direction] = DEGRADATION_DIRECTIONS,
) -> Column:
    """Return whether a metric's `share` is worse than its `baseline` by more than `tolerance`."""
    signs = [
        F.when(F.col("metric") == name, _DIRECTION_SIGNS[direction])
        for name, direction in worse_when.items()
    ]
    # Round to nine decimals so floating-point error cannot flag a delta equal to the tolerance.
    delta = F.round(F.coalesce(*signs, F.lit(None)) * F.expr("share - baseline"), 9)
    return F.coalesce(delta > tolerance, F.lit(False))
