"""Concurrency measurement and burst detection for model calls."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightmill.functions.times import HOUR, SECOND, epoch_micros, from_epoch_micros
from insightmill.operators.joins import salted_join
from insightmill.operators.ordered import with_running_aggregates
from insightmill.operators.relational import aggregate


def get_model_calls(spans: DataFrame) -> DataFrame:
    """Return deduplicated LLM spans, one per call attempt. Duplicate spans are exact copies."""
    return spans.filter("span_type = 'llm'").drop("span_type").distinct()


def compute_concurrent_load(
    calls: DataFrame,
    key: Sequence[str],
    duration: Column,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Compute the total weight of in-flight calls per key at each call start time.

    A call is in flight from `started_at` for `duration` microseconds (end exclusive), or
    indefinitely if that is null. Starts add their weights and ends subtract them, so the load is a
    running sum and needs no self-join. For each weight `w`, the result has `w`, the total load,
    and `starting_w`, the load from calls that start at that timestamp.
    """
    start_micros = epoch_micros("started_at")
    events = (
        calls.withColumns(
            {
                **weights,
                "begins": start_micros,
                "ends": F.try_add(start_micros, duration),
            }
        )
        .selectExpr(*key, *weights, "stack(2, begins, 1, ends, -1) AS (instant, sign)")
        .filter("instant IS NOT NULL")
    )
    load_deltas = aggregate(
        events,
        [*key, "instant"],
        "max(sign) > 0 AS has_start",
        *(f"sum(sign * {name}) AS change_{name}" for name in weights),
        *(
            f"sum({name}) FILTER (WHERE sign > 0) AS starting_{name}"
            for name in weights
        ),
    )
    running_sums = {name: f"change_{name}" for name in weights}
    time_buckets = [F.expr(f"instant DIV {width}") for width in (HOUR, SECOND)]
    loads = with_running_aggregates(
        load_deltas, key, time_buckets, ["instant"], running_sums
    )
    return loads.filter("has_start").select(
        *key,
        from_epoch_micros("instant").alias("started_at"),
        *weights,
        *(f"starting_{name}" for name in weights),
    )


def find_call_bursts(calls: DataFrame, max_gap: int) -> DataFrame:
    """Sessionise each model's calls into bursts with no gap longer than `max_gap` microseconds.

    Returns model_name, first_at, last_at, calls and traces. Calls in one `max_gap`-wide time bucket
    always share a burst, so the window sorts only one row per bucket, regardless of burst size.
    """
    start_micros = epoch_micros("started_at")
    trace_buckets = aggregate(
        calls.withColumn("slot", start_micros - F.pmod(start_micros, F.lit(max_gap))),
        ["model_name", "slot", "trace_id"],
        "min(started_at) AS first_at",
        "max(started_at) AS last_at",
        "count(*) AS calls",
    )
    buckets = aggregate(
        trace_buckets,
        ["model_name", "slot"],
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
    )
    model_window = Window.partitionBy("model_name").orderBy("slot")
    gap = epoch_micros("first_at") - F.lag(epoch_micros("last_at")).over(model_window)
    numbered_buckets = buckets.withColumn("opens", gap > max_gap).select(
        "model_name", "slot", F.count_if("opens").over(model_window).alias("burst_no")
    )
    # A struct join key also matches rows where model_name is null.
    join_key = F.struct("model_name", "slot").alias("place")
    burst_lookup = numbered_buckets.select(join_key, "burst_no")
    return aggregate(
        salted_join(
            trace_buckets.select("*", join_key),
            burst_lookup,
            ["place"],
            spread_by=["trace_id"],
        ),
        ["model_name", "burst_no"],
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "sum(calls) AS calls",
        "count(DISTINCT trace_id) AS traces",
    ).drop("burst_no")
