"""Streaming jobs that monitor the model endpoint using incoming traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.times import SECOND
from insightmill.operators.calls import find_call_bursts
from insightmill.operators.relational import aggregate
from insightmill.sources import Source, Warehouse, materialize, read_stream
from insightmill.sources.day_log import collect_distinct_days
from insightmill.streaming.runner import Pace, run_stream

_WINDOW_KEY = ["window_start", "model_name"]
_BURST_KEY = ["model_name", "first_at", "last_at"]


def stream_call_health(
    spark: SparkSession,
    source: Source,
    *,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    output: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each model's traffic, error rate and latency per sliding window in `call_health`.

    Calls are logged in `seen_calls` so duplicates are dropped no matter how late they arrive. Each
    micro-batch appends only its partial aggregates for the affected windows.
    """
    output = output or Warehouse.scratch(spark)
    call_log = output.day_log("seen_calls", ["span_id"])
    table = output.counter_table(
        "call_health",
        _WINDOW_KEY,
        ["calls", "errors", "tokens"],
        maxima=["max_latency_ms"],
    )
    window_start = F.window("started_at", window, slide)["start"].alias("window_start")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        days = collect_distinct_days(batch_df)
        call_log.add(batch_df, days, batch_id)
        metrics_df = aggregate(
            call_log.read(days, like=batch_df, batch=batch_id),
            [window_start, "model_name"],
            "count(*) AS calls",
            "count(error_code) AS errors",
            "sum(zeroifnull(input_tokens) + zeroifnull(output_tokens)) AS tokens",
            "max(latency_ms) AS max_latency_ms",
        )
        table.append(metrics_df, batch_id)

    metric_cols = ("latency_ms", "input_tokens", "output_tokens")
    run_stream(
        _read_call_stream(spark, source, pace, *metric_cols), write_batch, table, pace
    )
    return table.read().selectExpr(
        *_WINDOW_KEY,
        "calls",
        "errors / calls AS error_rate",
        "tokens",
        "max_latency_ms",
    )


def stream_rate_limit_bursts(
    spark: SparkSession,
    source: Source,
    *,
    gap_seconds: int = 60,
    output: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize rate-limit errors into bursts, maintained in `rate_limit_bursts`.

    A late-arriving call can merge two bursts, and distinct trace counts are not additive. Calls
    are therefore logged in `rate_limited_calls`, and each micro-batch recomputes the bursts that
    overlap its dates, retracting their old rows and appending the new ones.
    """
    output = output or Warehouse.scratch(spark)
    call_log = output.day_log("rate_limited_calls", ["span_id"])
    table = output.counter_table("rate_limit_bursts", _BURST_KEY, ["calls", "traces"])
    rate_limited_df = _read_call_stream(spark, source, pace, "trace_id").filter(
        "error_code = 'rate_limited'"
    )
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    burst_days = F.sequence(
        F.to_date(F.col("first_at") - gap), F.to_date(F.col("last_at") + gap)
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        days = collect_distinct_days(batch_df)
        call_log.add(batch_df, days, batch_id)
        is_affected = F.exists(burst_days, lambda day: day.isin(*days))
        stored_df = (
            table.read()
            if table.exists()
            else find_call_bursts(batch_df, gap_seconds * SECOND).limit(0)
        )
        old_df = materialize(stored_df.filter(is_affected), "bursts")
        calls_df = call_log.read(
            days
            | collect_distinct_days(old_df.select(F.explode(burst_days).alias("day"))),
            like=batch_df,
        )
        new_df = find_call_bursts(
            materialize(calls_df, "calls"), gap_seconds * SECOND
        ).filter(is_affected)
        table.append(
            new_df.union(old_df.selectExpr(*_BURST_KEY, "-calls", "-traces")), batch_id
        )

    run_stream(rate_limited_df, write_batch, table, pace)
    return table.read()


def _read_call_stream(
    spark: SparkSession, source: Source, pace: Pace, *columns: str
) -> DataFrame:
    spans_df = read_stream(spark, source, "trace_spans", pace.files_per_batch)
    base_cols = ("span_id", "model_name", "started_at", "error_code")
    day_col = F.to_date("started_at").alias("day")
    return spans_df.filter("span_type = 'llm'").select(*base_cols, *columns, day_col)
