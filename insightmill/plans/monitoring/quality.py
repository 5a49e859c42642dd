"""Monitor the deployed prompt and customer reviews for degradation and drift."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightmill.functions.insights import is_known_sentiment
from insightmill.functions.text import text_digest
from insightmill.functions.times import MINUTE, epoch_micros, week_start
from insightmill.operators import metrics
from insightmill.operators.joins import point_in_time_join
from insightmill.operators.ordered import build_hot_key_predicate, with_previous
from insightmill.operators.prompts import alias_periods
from insightmill.operators.relational import aggregate
from insightmill.operators.replies import explode_topics, with_sentiment, with_topics
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION, TOPICS


def detect_degradation(
    spark: SparkSession,
    source: Source,
    *,
    lookback_days: int = metrics.LOOKBACK_DAYS,
    tolerance: float = metrics.TOLERANCE,
    worse_when: Mapping[str, metrics.Direction] = metrics.DEGRADATION_DIRECTIONS,
    output: Warehouse | None = None,
) -> DataFrame:
    """Flag days whose response validity or sentiment is worse than in the lookback window.

    Overwrites `daily_quality` with all rows and `degradation_alerts` with the degraded rows.
    """
    output = output or Warehouse.scratch(spark)
    insights = read_table(spark, source, "review_insights", "review_date", "insight")
    shares = metrics.daily_quality(insights)
    daily_quality = output.table("daily_quality").replace(
        metrics.detect_degradation(shares, lookback_days, tolerance, worse_when)
    )
    output.table("degradation_alerts").replace(daily_quality.filter("degraded"))
    return daily_quality


def version_flip_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often an unchanged review's sentiment flips when it is reprocessed."""
    columns = ("review_id", "processed_at", "prompt_version", "review", "insight")
    insights = read_table(spark, source, "review_insights", *columns)
    responses = (
        with_sentiment(insights)
        .withColumn(
            "answered_text", F.when(F.isnotnull("insight"), text_digest("review"))
        )
        .select(
            "review_id", "processed_at", "prompt_version", "answered_text", "sentiment"
        )
    )
    lag_columns = ["processed_at", "prompt_version", "answered_text", "sentiment"]
    add_lag = partial(
        with_previous, key=["review_id"], order="processed_at", columns=lag_columns
    )
    is_hot_key = build_hot_key_predicate(insights, ["review_id"])
    # Most reviews have few rows, so one shuffle computes the lag and makes duplicates adjacent.
    # Only hot keys, which would skew a task, incur the cost of deduplicating and bucketing first.
    regular_rows = add_lag(responses.filter(~is_hot_key), slice_no=None)
    minute = F.floor(epoch_micros("processed_at") / MINUTE)
    hot_rows = add_lag(responses.filter(is_hot_key).distinct(), slice_no=minute)
    is_duplicate = F.col("previous").eqNullSafe(F.struct(*lag_columns))
    transitions = (
        regular_rows.union(hot_rows)
        .filter(~is_duplicate)
        .filter("answered_text = previous.answered_text")
    )
    return aggregate(
        transitions,
        [
            F.expr("previous.prompt_version AS from_version"),
            F.expr("prompt_version AS to_version"),
        ],
        "count(*) AS step_count",
        "count_if(sentiment IS DISTINCT FROM previous.sentiment) AS flips",
        """count_if(sentiment = 'positive' AND previous.sentiment = 'negative'
                    OR sentiment = 'negative' AND previous.sentiment = 'positive') AS reversals""",
    ).selectExpr("*", "flips / step_count AS flip_rate")


def weekly_topic_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure weekly topic distribution drift from the previous week and from the golden set.

    Uses total variation distance: 0 for identical distributions, 1 for no topics in common.
    """
    insights = read_table(spark, source, "review_insights", "review_date", "insight")
    dated_insights = with_topics(insights.filter("review_date IS NOT NULL"))
    weekly_shares = _topic_shares(
        dated_insights, week_start("review_date").alias("week_start")
    )
    golden = read_table(spark, source, "golden_reviews", "expected_topics").toDF(
        "topics"
    )
    # An unpartitioned window is safe here because there is only one row per week.
    previous_week = Window.orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    baselines = {
        "previous_mix": F.first("mix").over(previous_week),
        "golden_mix": _topic_shares(golden).select("mix").scalar(),
    }
    return weekly_shares.withColumns(baselines).select(
        "week_start",
        "mentions",
        _total_variation_distance("mix", "previous_mix").alias("drift_from_previous"),
        _total_variation_distance("mix", "golden_mix").alias("drift_from_golden"),
    )


def production_period_quality(
    spark: SparkSession,
    source: Source,
    *,
    prompt_name: str = INSIGHT_PROMPT,
    output: Warehouse | None = None,
) -> DataFrame:
    """Compare response validity across production version changes to inform rollbacks."""
    in_production = (F.col("prompt_name") == prompt_name) & (
        F.col("alias_name") == PRODUCTION
    )
    assignments = PromptRegistry(spark, source, output).alias_log.filter(in_production)
    periods = alias_periods(assignments, changes_only=True)
    columns = ("processed_at", "prompt_version", "insight")
    responses = with_sentiment(
        read_table(spark, source, "review_insights", *columns)
    ).select(
        "processed_at",
        F.col("prompt_version").alias("used_version"),
        is_known_sentiment("sentiment").alias("is_valid"),
    )
    # Union the periods as uncounted placeholder rows so periods with no responses still appear.
    matched = point_in_time_join(responses, periods, "processed_at").filter(
        "period_no IS NOT NULL"
    )
    return aggregate(
        matched.unionByName(periods, allowMissingColumns=True),
        ["period_no", "prompt_version", "valid_from", "valid_to"],
        "count(is_valid) AS cnt",
        "count_if(used_version != prompt_version) AS off_version",
        "avg(int(is_valid)) AS valid_share",
    ).selectExpr(
        "*", "valid_share - lag(valid_share) OVER (ORDER BY period_no) AS share_change"
    )


def _topic_shares(df: DataFrame, *group_by: Column) -> DataFrame:
    """Return each group's count of known-topic mentions and each topic's share of that count."""
    fractions = ", ".join(
        f"try_divide(count_if(topic = '{name}'), count(*))" for name in TOPICS
    )
    mentions = explode_topics(df).filter(F.col("topic").isin(*TOPICS))
    return aggregate(
        mentions, group_by, "count(*) AS mentions", f"array({fractions}) AS mix"
    )


def _total_variation_distance(left_column: str, right_column: str) -> Column:
    abs_diffs = f"zip_with({left_column}, {right_column}, (a, b) -> abs(a - b))"
    return F.expr(f"aggregate({abs_diffs}, 0D, (total, gap) -> total + gap) / 2")
