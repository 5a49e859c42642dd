"""Streaming jobs that generate review insights and track inference latency."""

import math
from dataclasses import replace
from datetime import date, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.times import HOUR, MINUTE, SECOND, epoch_micros
from insightmill.models import Model, dry_run
from insightmill.operators.extraction import generate_review_insights
from insightmill.operators.joins import join_dimension, near_ids
from insightmill.operators.ordered import with_running_aggregates
from insightmill.operators.relational import aggregate
from insightmill.operators.reviews import enforce_delivery_order, project_reviews
from insightmill.plans.inference.insights_table import INSIGHTS_TABLE, to_storage_schema
from insightmill.plans.model_jobs import model_job, open_journal
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, read_stream
from insightmill.sources.day_log import DatePartitionedLog, collect_distinct_days
from insightmill.sources.tables import Table
from insightmill.streaming.runner import Pace, run_stream
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION

_DELIVERY_KEY = ["review_id", "ingested_at"]


@model_job(model=dry_run.EXTRACTOR)
def stream_insights(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
    pace: Pace = Pace(),
) -> DataFrame:
    """Generate one insight per review delivery as input files arrive.

    Appends to `review_insights`. Deliveries are deduplicated against `answered_deliveries` before
    the model is called, which also skips any that another job processed before this run of the
    stream. A review's latest edit remains its current row even if edits arrive out of order.
    """
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, PRODUCTION)
    table = output.table(INSIGHTS_TABLE)
    delivery_log = output.day_log("answered_deliveries", _DELIVERY_KEY)
    reviews_df = project_reviews(
        read_stream(spark, source, "reviews", pace.files_per_batch)
    )
    if folders := _list_folders_since_last_batch(table):
        processed_df = _with_ingestion_day(
            _filter_known_deliveries(spark.read.parquet(*folders)).select(
                *_DELIVERY_KEY
            )
        )
        delivery_log.add(processed_df, collect_distinct_days(processed_df), "before")

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        days = collect_distinct_days(batch_df)
        if table.last_batch() != batch_name:
            # Use one journal per batch so that a restart does not scan the full response history.
            journal = model.journal and open_journal(
                spark, f"{model.journal.folder}/{batch_name}"
            )
            unprocessed_df = delivery_log.unseen(batch_df, days)
            insights_df = generate_review_insights(
                unprocessed_df, prompt, replace(model, journal=journal)
            )
            table.append(
                to_storage_schema(
                    enforce_delivery_order(
                        insights_df,
                        _find_superseding_insights(insights_df, table, delivery_log),
                    )
                ),
                batch_name,
            )
        delivery_log.add(batch_df.select(*_DELIVERY_KEY, "day"), days, batch_name)

    run_stream(_with_ingestion_day(reviews_df), write_batch, table, pace)
    return _filter_known_deliveries(table.read()).select(
        *_DELIVERY_KEY, "franchiseid", "review_date", "insight", "prompt_version"
    )


def stream_insight_delay(
    spark: SparkSession,
    source: Source,
    *,
    deadline_hours: int = 48,
    output: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track the latency from each review delivery to its first answer in `insight_delays`.

    Either event may arrive first or arbitrarily late, which a stream-stream outer join does not
    support. Instead, both are logged in `delay_events`, and each batch recomputes the affected
    reviews from the date partitions within the deadline of its own dates.
    """
    output = output or Warehouse.scratch(spark)
    event_log = output.day_log("delay_events", ["review_id", "at", "is_answer"])
    precedence = ["on_time", "ingested_at - answered_at"]
    delays_table = output.keyed_table(
        "insight_delays", _DELIVERY_KEY, precedence=precedence
    )
    margin_days = math.ceil(deadline_hours / 24)
    deliveries_df = read_stream(spark, source, "reviews", pace.files_per_batch)
    replies_df = read_stream(spark, source, "review_insights", pace.files_per_batch)
    delivery_events_df = deliveries_df.selectExpr(
        "new_id AS review_id", "ingested_at AS at", "false AS is_answer"
    )
    answer_events_df = replies_df.filter("insight IS NOT NULL").selectExpr(
        "review_id", "processed_at", "true"
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        days = collect_distinct_days(batch_df)
        event_log.add(batch_df, days, batch_name)
        window_events_df = event_log.read(
            _expand_days(days, margin_days), like=batch_df
        )
        affected_ids_df = batch_df.select("review_id").distinct()
        events_df = join_dimension(
            window_events_df, affected_ids_df, ["review_id"], spread_by=["at"]
        )
        # A delivery's answer may fall outside this date range; its stored row then takes precedence.
        delays_table.append(
            _match_first_answers(events_df, deadline_hours * HOUR), batch_name
        )

    run_stream(
        delivery_events_df.union(answer_events_df).withColumn("day", F.to_date("at")),
        write_batch,
        delays_table,
        pace,
    )
    return delays_table.read()


def _list_folders_since_last_batch(table: Table) -> list[str]:
    """List folders written by deployments, daily runs and repairs while the stream was stopped."""
    last_batch_suffix = f"-{table.last_batch()}"
    return list(
        takewhile(
            lambda folder: not folder.endswith(last_batch_suffix),
            reversed(table.folders()),
        )
    )


def _find_superseding_insights(
    deliveries_df: DataFrame, table: Table, delivery_log: DatePartitionedLog
) -> DataFrame | None:
    """Return stored insights that may supersede `deliveries_df`, or None if no delivery is late.

    Late deliveries are detected from the log's latest partition, and only their IDs are looked up.
    """
    if not (last_day := delivery_log.last_day()):
        return None
    max_ingested_at_df = delivery_log.read(
        [last_day], like=deliveries_df.select(*_DELIVERY_KEY, "day")
    ).agg(F.max("ingested_at"))
    late_df = deliveries_df.filter(F.col("ingested_at") < max_ingested_at_df.scalar())
    return (
        None
        if late_df.isEmpty()
        else near_ids(to_storage_schema(table.read()), late_df, "review_id")
    )


def _with_ingestion_day(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.withColumn("day", F.to_date("ingested_at"))


def _filter_known_deliveries(insights_df: DataFrame) -> DataFrame:
    return to_storage_schema(insights_df).filter("ingested_at IS NOT NULL")


def _expand_days(days: set[date], margin_days: int) -> set[date]:
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }


def _match_first_answers(events_df: DataFrame, deadline_micros: int) -> DataFrame:
    """Match each delivery to the first answer at or after it, if within `deadline_micros`.

    Uses a running minimum of answer timestamps in descending time order to avoid a range join.
    """
    timestamps_df = aggregate(
        events_df,
        ["review_id", "at"],
        "bool_or(NOT is_answer) AS has_delivery",
        "min(at) FILTER (WHERE is_answer) AS answer",
    )
    next_answers_df = with_running_aggregates(
        timestamps_df,
        key=["review_id"],
        slices=[-F.floor(epoch_micros("at") / MINUTE)],
        order=[F.desc("at")],
        outputs={"next_answer": "answer"},
        combine=F.min,
    )
    delay_micros = epoch_micros("next_answer") - epoch_micros("at")
    delays_df = next_answers_df.filter("has_delivery").withColumn(
        "wait", F.when(delay_micros <= deadline_micros, delay_micros)
    )
    return delays_df.selectExpr(
        "review_id",
        "at AS ingested_at",
        "if(wait IS NULL, NULL, next_answer) AS answered_at",
        f"wait DIV {SECOND} AS delay_seconds",
        "wait IS NOT NULL AS on_time",
    )
