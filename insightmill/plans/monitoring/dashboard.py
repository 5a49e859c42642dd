"""Build the tables for the sentiment and topic dashboard."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.operators import metrics
from insightmill.operators.joins import join_dimension, near_ids
from insightmill.operators.relational import (
    aggregate,
    count_by,
    share_of_total,
    sort_by_count,
)
from insightmill.operators.replies import insight_fields, with_sentiment
from insightmill.operators.reviews import get_latest_insights
from insightmill.sources import Source, Warehouse, materialize, read_table
from insightmill.sources.feeds import IncrementalLoad, Feed
from insightmill.sources.tables import MergeOnReadTable
from insightmill.vocabulary import TOPICS

_COUNT_KEY = ("review_date", "sentiment")


def sentiment_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Report the count and percentage of stored insights by sentiment."""
    return metrics.sentiment_distribution(
        read_table(spark, source, "review_insights", "insight")
    )


def topic_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often each topic is mentioned in the stored insights."""
    return metrics.topic_distribution(
        read_table(spark, source, "review_insights", "insight")
    )


def daily_metrics(
    spark: SparkSession, source: Source, *, output: Warehouse | None = None
) -> DataFrame:
    """Recompute daily sentiment shares and topic counts.

    Overwrites `daily_metrics`. The table has too few rows per day to partition by date, so it is
    sorted by date instead and date filters use Parquet statistics for data skipping.
    """
    output = output or Warehouse.scratch(spark)
    insights = read_table(spark, source, "review_insights", "review_date", "insight")
    sorted_metrics = metrics.daily_metrics(insights).orderBy("review_date")
    return output.table("daily_metrics").replace(sorted_metrics)


def write_reports(insights: DataFrame, output: Warehouse) -> DataFrame:
    """Overwrite `sentiment_shares` and `topic_counts` from a single scan and return the shares."""
    counts = materialize(metrics.label_counts(insights), "label-counts")
    sentiments, topics = (
        counts.filter(F.col("metric") == name).select(F.col("label").alias(name), "cnt")
        for name in ("sentiment", "topic")
    )
    output.table("topic_counts").replace(sort_by_count(topics, "topic"))
    shares = sort_by_count(share_of_total(sentiments), "sentiment")
    return output.table("sentiment_shares").replace(shares)


def sentiment_counts_table(output: Warehouse) -> MergeOnReadTable:
    """Return the table of review counts by date and sentiment. Reads omit zero-count groups."""
    return output.counter_table("daily_sentiment_counts", _COUNT_KEY, ["cnt"])


def merge_late_metrics(
    spark: SparkSession, source: Source, *, output: Warehouse | None = None
) -> DataFrame:
    """Merge new insights into `daily_sentiment_counts` and return the groups that changed.

    Loads the files added since the last merge, regardless of row timestamps, so reruns are
    idempotent. The first run counts all but the latest day, then merges that day. If the input was
    rewritten or has no files, the deltas come from a full recount.
    """
    table = sentiment_counts_table(output or Warehouse.scratch(spark))
    columns = ("review_id", "review_date", "insight", "processed_at")
    feed = Feed(spark, source, "review_insights", *columns)
    if table.exists():
        load = feed.since(f"{table.path}/_covered/{table.last_batch()}")
    else:
        day = F.to_date("processed_at")
        is_latest_day = day == feed.rows.agg(F.max(day)).first()[0]
        load = IncrementalLoad(
            feed.rows.filter(~is_latest_day), feed.rows.filter(is_latest_day)
        )
        table.append(_count_latest_sentiments(load.earlier))
    if load:
        previous = _get_previous_insights(load)
        before = _count_latest_sentiments(previous)
        after = _count_latest_sentiments(previous.union(load.new))
    else:
        before = table.read()
        after = _count_latest_sentiments(feed.rows)
    signed_counts = after.union(before.withColumn("cnt", -F.col("cnt")))
    deltas = aggregate(signed_counts, _COUNT_KEY, "sum(cnt) AS cnt").filter("cnt != 0")

    # The bookmark only takes effect once the batch with the same ID is committed.
    batch_id = uuid.uuid4().hex
    feed.save_bookmark(f"{table.path}/_covered/{batch_id}")
    applied_deltas = table.append(deltas, batch_id).withColumnRenamed("cnt", "change")
    groups = aggregate(
        table.read().unionByName(applied_deltas, allowMissingColumns=True),
        _COUNT_KEY,
        "coalesce(sum(cnt), 0) - sum(change) AS cnt_before",
        "coalesce(sum(cnt), 0) AS cnt_after",
    )
    return groups.filter("cnt_before != cnt_after").selectExpr(
        "*",
        """CASE WHEN cnt_before = 0 THEN 'insert'
                WHEN cnt_after = 0 THEN 'delete'
                ELSE 'update' END AS change_kind""",
    )


def topic_sentiment_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sentiment and feedback per topic at chain, shop and shop-month grain."""
    fields = insight_fields(
        get_latest_insights(read_table(spark, source, "review_insights"))
    )
    known_topics = F.array_intersect("topics", F.lit(list(TOPICS)))
    mentions = fields.withColumn("topic", F.explode(known_topics))
    # Pre-aggregate to the finest grain, because the grouping sets triple their input rows.
    monthly = aggregate(
        mentions,
        ["topic", "franchiseid", F.trunc("review_date", "month").alias("month_start")],
        "count(*) AS review_count",
        "count_if(sentiment = 'positive') AS positive",
        "count_if(sentiment = 'negative') AS negative",
        "count_if(has_feedback) AS with_feedback",
    )
    dimensions = monthly.columns[:3]
    measures = monthly.columns[3:]
    grain = """CASE WHEN grouping(franchiseid) = 1 THEN 'chain'
                    WHEN grouping(month_start) = 1 THEN 'shop'
                    ELSE 'shop_month' END AS grain"""
    return (
        monthly.groupingSets([dimensions[:1], dimensions[:2], dimensions], *dimensions)
        .agg(F.expr(grain), *(F.sum(name).alias(name) for name in measures))
        .select("grain", *dimensions, *measures)
    )


def _count_latest_sentiments(insights: DataFrame) -> DataFrame:
    return count_by(with_sentiment(get_latest_insights(insights)), *_COUNT_KEY)


def _get_previous_insights(load: IncrementalLoad) -> DataFrame:
    """Return the latest prior insight per review in the load, without shuffling other history."""
    ids = load.new.select("review_id").distinct()
    pruned_history = near_ids(load.earlier, load.new, "review_id")
    matched_history = join_dimension(
        pruned_history, ids, ["review_id"], spread_by=["processed_at"]
    )
    return materialize(get_latest_insights(matched_history), "reprocessed")
