"""Streaming jobs that maintain tables derived from raw model replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import is_known_sentiment, first_schema_error
from insightmill.functions.ratios import percent
from insightmill.operators.relational import aggregate, latest_per_key
from insightmill.operators.replies import with_sentiment, with_strict_insight
from insightmill.sources import Source, Warehouse, read_stream
from insightmill.streaming.runner import Pace, run_stream
from insightmill.vocabulary import SENTIMENTS


def stream_daily_sentiment(
    spark: SparkSession,
    source: Source,
    *,
    output: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain sentiment counts in `daily_sentiment`, with one row of streaming state per day."""
    output = output or Warehouse.scratch(spark)
    table = output.keyed_table("daily_sentiment", ["review_date"], precedence=["cnt"])
    daily_counts_df = (
        with_sentiment(
            read_stream(spark, source, "review_insights", pace.files_per_batch)
        )
        .groupBy("review_date")
        .agg(
            F.count("*").alias("cnt"),
            *(
                F.count_if(F.col("sentiment") == sentiment).alias(sentiment)
                for sentiment in SENTIMENTS
            ),
            F.count_if(~is_known_sentiment("sentiment")).alias("unusable"),
        )
        .withColumn("negative_pct", percent("negative", "cnt"))
    )
    run_stream(daily_counts_df, table.append, table, pace)
    return table.read()


def stream_latest_insights(
    spark: SparkSession,
    source: Source,
    *,
    output: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest insight for each review into `latest_insights`.

    Successful calls take precedence over failed ones, then newer rows over older ones, regardless
    of arrival order. The table applies this precedence itself, so the stream is stateless.
    """
    output = output or Warehouse.scratch(spark)
    precedence = ["insight IS NOT NULL", "processed_at"]
    table = output.keyed_table("latest_insights", ["review_id"], precedence)
    replies_df = read_stream(
        spark, source, "review_insights", pace.files_per_batch
    ).select("review_id", "franchiseid", "prompt_version", "processed_at", "insight")

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.append(latest_per_key(batch_df, ["review_id"], precedence), batch_name)

    run_stream(replies_df, write_batch, table, pace)
    return table.read()


def stream_reply_validation(
    spark: SparkSession,
    source: Source,
    *,
    alert_above: float = 0.25,
    output: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate incoming replies against the insight schema and count failures per day.

    Valid replies are parsed into `accepted_replies`; invalid ones are written unparsed to
    `quarantined_replies` with a reason. `validation_alerts` lists the days on which the quarantine
    rate exceeds `alert_above`.
    """
    output = output or Warehouse.scratch(spark)
    accepted_table = output.table("accepted_replies")
    quarantine_table = output.table("quarantined_replies")
    counts_table = output.counter_table(
        "validation_counts", ["run_date"], ["accepted", "quarantined"]
    )
    exceeds_threshold = F.col("quarantined") > alert_above * F.expr(
        "accepted + quarantined"
    )
    replies_df = read_stream(spark, source, "review_insights", pace.files_per_batch)
    failure_reason = F.when(F.isnull("insight"), "no_reply").otherwise(
        first_schema_error(F.col("parsed"))
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        daily_counts_df = aggregate(
            batch_df,
            [F.to_date("processed_at").alias("run_date")],
            "count_if(reason IS NULL) AS accepted",
            "count(reason) AS quarantined",
        )
        valid_df = batch_df.filter("reason IS NULL").select(
            *replies_df.columns, "parsed.*"
        )
        batch_df.persist()
        try:
            accepted_table.append(valid_df.drop("insight"), batch_name)
            quarantine_table.append(
                batch_df.filter("reason IS NOT NULL").drop("parsed"), batch_name
            )
            counts_table.append(daily_counts_df, batch_name)
        finally:
            batch_df.unpersist()
        output.table("validation_alerts").replace(
            counts_table.read().filter(exceeds_threshold), batch_name
        )

    validated_df = with_strict_insight(replies_df, "insight").withColumn(
        "reason", failure_reason
    )
    run_stream(validated_df, write_batch, counts_table, pace)
    return counts_table.read().withColumn("alert", exceeds_threshold)
