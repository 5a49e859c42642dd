"""Report the cost of model calls and the load on the endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.times import MILLISECOND, MINUTE, week_start
from insightmill.operators.calls import compute_concurrent_load, get_model_calls
from insightmill.operators.relational import aggregate
from insightmill.sources import Source, read_table

_CALL_DATE = "to_date(started_at) AS call_date"
# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2^14 buckets, for a standard error of about 0.8%.
_SKETCH_BITS = 14


def read_calls(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read `span_id` and `columns` for all traced model calls, deduplicated."""
    return get_model_calls(
        read_table(spark, source, "trace_spans", "span_id", "span_type", *columns)
    )


def daily_token_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Report calls, failures, tokens and latency per day, model and prompt version.

    The 95th percentile is exact. It is computed from a histogram of whole milliseconds, which
    avoids sorting the individual calls in each group.
    """
    group_by = ["call_date", "model_name", "prompt_version"]
    columns = (
        "started_at",
        "latency_ms",
        "input_tokens",
        "output_tokens",
        "error_code",
    )
    calls = read_calls(spark, source, *group_by[1:], *columns).selectExpr(
        "*", _CALL_DATE
    )
    histogram = aggregate(
        calls,
        [*group_by, F.expr("if(error_code IS NULL, latency_ms, NULL) AS latency")],
        "count(*) AS calls",
        "count(error_code) AS failed",
        "count(latency_ms) FILTER (WHERE error_code IS NULL) AS timed",
        "sum(input_tokens) AS input_tokens",
        "sum(output_tokens) AS output_tokens",
    )
    partition_by = f"PARTITION BY {', '.join(group_by)}"
    in_tail = f"100 * sum(timed) OVER ({partition_by} ORDER BY latency) >= 95 * sum(timed) OVER ({partition_by})"
    return aggregate(
        histogram.withColumn("in_tail", F.expr(in_tail)),
        group_by,
        "sum(calls) AS calls",
        "sum(failed) AS failed",
        "coalesce(sum(input_tokens), 0) AS input_tokens",
        "coalesce(sum(output_tokens), 0) AS output_tokens",
        "try_divide(sum(double(latency) * timed), sum(timed)) AS mean_latency_ms",
        "min(latency) FILTER (WHERE in_tail) AS p95_latency_ms",
    )


def peak_call_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute peak call concurrency per model and day, to size `max_in_flight`."""
    calls = read_calls(spark, source, "model_name", "started_at", "latency_ms")
    concurrency = compute_concurrent_load(
        calls.filter("model_name IS NOT NULL AND latency_ms > 0"),
        key=["model_name"],
        duration=F.try_multiply("latency_ms", F.lit(MILLISECOND)),
        weights={"calls": F.lit(1)},
    )
    return aggregate(
        concurrency,
        ["model_name", F.expr(_CALL_DATE)],
        "sum(starting_calls) AS calls",
        "max(calls) AS peak_in_flight",
        "min_by(started_at, (-calls, started_at)) AS peak_at",
    )


def peak_token_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily peak calls and tokens per rolling minute, to compare with rate limits."""
    columns = (
        "model_name",
        "started_at",
        "input_tokens",
        "output_tokens",
        "error_code",
    )
    rolling_usage = compute_concurrent_load(
        read_calls(spark, source, *columns).filter("model_name IS NOT NULL"),
        key=["model_name"],
        duration=F.lit(MINUTE),
        weights={
            "calls": F.lit(1),
            "tokens": F.expr("zeroifnull(input_tokens) + zeroifnull(output_tokens)"),
            "refusals": F.expr("if(error_code = 'rate_limited', 1, 0)"),
        },
    )
    return aggregate(
        rolling_usage,
        ["model_name", F.expr(_CALL_DATE)],
        "max(calls) AS peak_calls",
        "max(tokens) AS peak_tokens",
        "sum(starting_refusals) AS rate_limited",
    )


def approx_latency_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and tail latency per model and prompt version using mergeable sketches."""
    group_by = ["model_name", "prompt_version"]
    calls = read_calls(spark, source, *group_by, "latency_ms", "error_code")
    return aggregate(
        calls.filter("error_code IS NULL AND latency_ms IS NOT NULL"),
        group_by,
        "count(*) AS calls",
        f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY}) AS at",
    ).selectExpr(
        *group_by, "calls", "at[0] AS p50_ms", "at[1] AS p95_ms", "at[2] AS p99_ms"
    )


def approx_distinct_prompts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate weekly and cumulative distinct review texts, i.e. the calls needed with a cache.

    Only weekly sketches are shuffled; the cumulative estimate comes from their running union.
    """
    texts = read_table(spark, source, "reviews", "review", "ingested_at")
    # Hash each text first because HLL sketches ignore empty strings.
    weekly_sketches = aggregate(
        texts.filter("review IS NOT NULL"),
        [week_start("ingested_at").alias("week_start")],
        "count(*) AS deliveries",
        f"hll_sketch_agg(xxhash64(review), {_SKETCH_BITS}) AS sketch",
    )
    return weekly_sketches.selectExpr(
        "week_start",
        "deliveries",
        "hll_sketch_estimate(sketch) AS distinct_texts",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY week_start)) AS distinct_to_date",
    )
