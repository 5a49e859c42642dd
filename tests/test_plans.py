"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import inspect
import re

import pytest

from insightmill import jobs
from insightmill.operators.relational import filter_from_min
from insightmill.operators.replies import insight_fields
from insightmill.sources import read_table
from tests.support import settings

READ_ONLY_JOBS = [
    name
    for name in jobs.__all__
    if "output" not in inspect.signature(getattr(jobs, name)).parameters
]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_nested_loop_joins_or_row_at_a_time_udfs(
    spark, sample_dir, explain, name
):
    plan = explain(getattr(jobs, name)(spark, sample_dir))
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (jobs.sentiment_distribution, "review:"),
        (jobs.topic_sentiment_rollup, "review:"),
        (jobs.compare_pass_rates, "reply:"),
        (jobs.sentiment_correctness, "review:"),
        (jobs.daily_token_usage, "request:"),
        (jobs.span_tree_paths, "request:"),
    ],
)
def test_unused_text_columns_are_pruned(spark, sample_dir, explain, job, unread):
    schemas = re.findall("ReadSchema: (.*)", explain(job(spark, sample_dir)))
    assert schemas and not any(unread in schema for schema in schemas)


def test_reply_is_parsed_once_and_other_filters_are_pushed_down(
    spark, sample_dir, explain
):
    fields = insight_fields(read_table(spark, sample_dir, "review_insights"))
    plan = explain(
        fields.filter("sentiment = 'negative' AND has_feedback AND franchiseid = 1")
    )
    assert plan.count("from_json(StructField(sentiment") == 1
    assert "EqualTo(franchiseid,1)" in plan


def test_version_flip_matrix_shuffles_typical_reviews_once(spark, sample_dir, explain):
    plan = explain(jobs.version_flip_matrix(spark, sample_dir))
    assert plan.count("hashpartitioning(review_id") == plan.count("ReadSchema") == 1
    assert "Broadcast" not in plan


def test_date_lower_bound_skips_older_files(spark, output):
    days = spark.range(1000, numPartitions=10).selectExpr(
        "date_from_unix_date(int(id)) AS day"
    )
    history = output.table("history").append(days)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        recent_df = filter_from_min(
            history, "day", days.filter("unix_date(day) >= 950")
        )
        assert len(recent_df.collect()) == 50
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


def test_daily_metrics_date_filter_is_pushed_down(spark, sample_dir, output, explain):
    jobs.daily_metrics(spark, sample_dir, output=output)
    metrics_df = (
        output.table("daily_metrics").read().filter("review_date = DATE'2025-02-03'")
    )
    assert "EqualTo(review_date,2025-02-03)" in explain(metrics_df)
    assert {row.metric for row in metrics_df.collect()} == {"sentiment", "topic"}


@pytest.mark.parametrize(
    "job", [jobs.top_improvement_hints, jobs.golden_candidate_sample]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, explain, job):
    assert re.search(r"row_number\(\), \d+, Partial", explain(job(spark, sample_dir)))
