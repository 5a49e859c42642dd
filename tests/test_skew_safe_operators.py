"""Tests that skew-safe operators match their standard Spark equivalents."""

from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from insightmill import jobs
from insightmill.operators import joins
from insightmill.operators.joins import (
    fan_out,
    is_broadcastable,
    point_in_time_join,
    salted_join,
    near_ids,
)
from insightmill.operators.ordered import (
    build_hot_key_predicate,
    with_row_number,
    with_running_aggregates,
    with_previous,
)
from insightmill.operators.span_trees import span_paths
from insightmill.sources import read_table
from tests.support import assert_matches_sql, to_multiset, settings

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_window():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half of its rows on key 0 and some null keys and values."""
    return spark.range(-300, 1500).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 != 0 THEN abs(hash(id)) % 40 END AS key",
        "nullif(hash(id) % 9, 3) AS value",
    )


@pytest.mark.parametrize("combine", [F.sum, F.min])
@pytest.mark.parametrize("widths", [[16], [256, 8]])
def test_running_aggregates_match_window_aggregates(skewed, combine, widths):
    buckets = [F.expr(f"id DIV {width}") for width in widths]
    result = with_running_aggregates(
        skewed, ["key"], buckets, ["id"], {"so_far": "value"}, combine
    )
    assert to_multiset(result) == to_multiset(
        skewed.withColumn("so_far", combine("value").over(reference_window()))
    )


@pytest.mark.parametrize("width", [1, 4, 64])
def test_with_previous_matches_lag(skewed, width):
    result = with_previous(
        skewed, ["key"], F.expr(f"id DIV {width}"), "id", ["id", "value"]
    )
    expected = skewed.withColumn(
        "previous", F.lag(F.struct("id", "value")).over(reference_window())
    )
    assert to_multiset(result) == to_multiset(expected)


def test_with_previous_matches_lag_without_buckets(skewed):
    result = with_previous(skewed, ["key"], None, "id", ["value"])
    expected = skewed.withColumn(
        "previous", F.lag(F.struct("value")).over(reference_window())
    )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("hot", [-1, None])
def test_hot_key_predicate_detects_skew_with_few_false_positives(spark, hot):
    key = F.when(F.expr("id % 5 = 0"), hot).otherwise(F.col("id"))
    df = spark.range(20_000).withColumn("key", key)
    matched_counts = to_multiset(
        df.filter(build_hot_key_predicate(df, ["key"])).select("key")
    )
    assert matched_counts[(hot,)] == 4000 and matched_counts.total() < 4200
    assert df.filter(build_hot_key_predicate(df, ["id"])).isEmpty()


def test_with_row_number_matches_window_across_range_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST):
        result = with_row_number(skewed, ["key"], ["id"], "n")
        assert len(result.inputFiles()) > 4
        assert to_multiset(result) == to_multiset(
            skewed.withColumn("n", F.row_number().over(reference_window()))
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = spark.range(30).selectExpr("int(id) AS key", "-id AS found")
    with settings(spark, NO_BROADCAST):
        result = salted_join(skewed, lookup_df, ["key"], ["id"], how)
        assert to_multiset(result) == to_multiset(skewed.join(lookup_df, "key", how))
        rows = result.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == 0}) >= 4


@pytest.mark.parametrize("count", [0, 3, 6])
def test_fan_out_matches_cross_join_below_and_above_inline_threshold(
    spark, skewed, count
):
    variants = spark.range(count).selectExpr(
        "nullif(id, 1) AS variant",
        "array('é\"') AS texts",
        "TIMESTAMP_NTZ'2025-03-09 02:30:00.000001' AS at",
    )
    expected = [
        (*row, *variant)
        for row, variant in product(skewed.collect(), variants.collect())
    ]
    assert to_multiset(fan_out(skewed, variants, most_inlined=4)) == to_multiset(
        expected
    )


def test_is_broadcastable_checks_row_count_and_byte_size(spark):
    assert is_broadcastable(spark.range(1000).selectExpr("repeat('x', 100)"))
    assert not is_broadcastable(spark.range(1000).selectExpr("repeat('x', 100000)"))
    assert not is_broadcastable(spark.range(10**12))


def test_point_in_time_join_distributes_skewed_week_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", 0)
    events = spark.range(400).selectExpr("id", "TIMESTAMP_NTZ'2025-03-04' AS at")
    periods = spark.sql("""SELECT 7 AS version, TIMESTAMP_NTZ'2025-01-01' AS valid_from,
                  NULL::timestamp_ntz AS valid_to""")
    with settings(spark, NO_BROADCAST):
        joined = point_in_time_join(events, periods, "at").select(
            "version", F.spark_partition_id()
        )
        versions, partition_ids = zip(*joined.collect())
    assert versions == (7,) * 400 and len(set(partition_ids)) >= 4


def test_near_ids_keeps_only_matching_buckets_despite_low_outlier(spark):
    target_ids_df = spark.sql("SELECT explode(array(3L, 999999L)) AS id")
    candidate_ids = {
        row.id for row in near_ids(spark.range(10**6), target_ids_df, "id").collect()
    }
    assert {3, 999_999} < candidate_ids and len(candidate_ids) <= 2048


@pytest.mark.parametrize(
    "job",
    [
        jobs.nearest_few_shot_examples,
        jobs.pair_runs,
        jobs.render_prompts,
        jobs.sentiment_correctness,
        jobs.stale_prompt_calls,
    ],
)
def test_jobs_match_reference_sql_without_broadcast(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "_MOST_INLINED_ROW_BYTES", 1)
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(job(spark, odd_dir), job, odd_dir)


@pytest.mark.parametrize("largest_gathered", [0, 1000])
def test_both_span_path_strategies_match_reference_sql(
    spark, odd_dir, largest_gathered
):
    paths = span_paths(read_table(spark, odd_dir, "trace_spans"), largest_gathered)
    assert_matches_sql(paths, jobs.span_tree_paths, odd_dir)
