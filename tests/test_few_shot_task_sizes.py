"""Test that task count, rather than task size, scales with review count and example size."""

import pytest
from pyspark.sql import functions as F

from insightmill import jobs
from insightmill.operators import joins
from insightmill.session import SHUFFLE_PARTITIONS_KEY
from insightmill.sources import Inputs
from tests.support import settings


def generate_inputs(spark, folder, reviews, examples, output_length=2):
    # Synthetic text: each review matches one example exactly and shares a trigram with all of them.
    reviews_df = spark.range(reviews).selectExpr(
        "id AS new_id",
        f"concat('bun', id % {examples}) AS review",
        "TIMESTAMP_NTZ'2025-03-04' AS ingested_at",
    )
    examples_df = spark.range(examples).selectExpr(
        "id AS shot_id",
        "'insight_extractor' AS prompt_name",
        "1 AS ordinal",
        "concat('bun', id) AS example_input",
        f"repeat('x', {output_length}) AS example_output",
    )
    return Inputs(folder, {"reviews": reviews_df, "few_shot_examples": examples_df})


def aggregate_per_task(df, *agg_exprs):
    with_partition_id = df.withColumn("task", F.spark_partition_id())
    return with_partition_id.groupBy("task").agg(*map(F.expr, agg_exprs)).collect()


@pytest.mark.parametrize("reviews", [500, 1500])
def test_prompt_bytes_per_task_are_bounded(spark, odd_dir, reviews):
    source = generate_inputs(spark, odd_dir, reviews, examples=2, output_length=100_000)
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "2"}):
        prompts = jobs.nearest_few_shot_prompts(spark, source)
        tasks = aggregate_per_task(
            prompts,
            "sum(octet_length(prompt)) AS size",
            "count_if(contains(prompt, '# Example 2')) AS complete",
        )
    assert sum(task.complete for task in tasks) == reviews
    assert max(task.size for task in tasks) <= 64 * 1024 * 1024


@pytest.mark.parametrize(
    ("reviews", "broadcast"), [(1000, True), (4000, True), (2000, False)]
)
def test_ranked_pairs_per_task_are_bounded(
    spark, odd_dir, monkeypatch, reviews, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", 0)
    source = generate_inputs(spark, odd_dir, reviews, examples=500)
    with settings(
        spark,
        {SHUFFLE_PARTITIONS_KEY: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        nearest_examples = jobs.nearest_few_shot_examples(spark, source)
        tasks = aggregate_per_task(
            nearest_examples,
            "500 * count_if(slot = 1) AS pairs",
            "count_if(slot = 1 AND shot_id = review_id % 500 AND similarity = 1) AS exact",
        )
    assert sum(task.exact for task in tasks) == reviews
    assert max(task.pairs for task in tasks) <= 400_000


def test_short_reviews_are_not_coalesced_below_configured_partition_count(
    spark, odd_dir
):
    source = generate_inputs(spark, odd_dir, reviews=400, examples=3)
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "8"}):
        assert (
            len(
                aggregate_per_task(
                    jobs.nearest_few_shot_examples(spark, source), "count(*)"
                )
            )
            >= 8
        )
