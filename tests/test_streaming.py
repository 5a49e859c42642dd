"""Tests that streams match batch results regardless of arrival order, batch size or restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from insightmill import jobs
from insightmill.operators.reviews import get_latest_insights
from insightmill.session import SHUFFLE_PARTITIONS_KEY
from tests.odd_tables import START
from tests.support import (
    to_multiset,
    query_duckdb,
    corrupt_files,
    settings,
    write_tables,
)

STREAMED_TABLES = ("reviews", "review_insights", "trace_spans", "verdicts")


def test_restart_calls_model_only_for_new_records(
    spark, odd_tables, tmp_path, output, recorder
):
    def run_stream():
        return jobs.stream_insights(
            spark, input_dir, model=recorder.model(), output=output
        ).count()

    input_dir = write_tables(tmp_path / "tables", **odd_tables)
    initial_count = run_stream()
    distinct_reviews_sql = "SELECT DISTINCT * FROM reviews WHERE review IS NOT NULL"
    assert len(recorder.take()) == len(query_duckdb(input_dir, distinct_reviews_sql))
    assert (run_stream(), recorder.take()) == (initial_count, [])
    write_tables(
        input_dir, reviews=[*odd_tables["reviews"], (1000, 1, None, "new", START)]
    )
    assert (run_stream(), len(recorder.take())) == (initial_count + 1, 1)
    added_df = output.table("review_insights").read().filter("review_id = 1000")
    assert added_df.first().review == "new"


def test_late_arriving_edit_does_not_replace_newer_version(
    spark, odd_tables, tmp_path, output, recorder
):
    def ingest_edits(*edits):
        rows = [
            (review_id, 1, None, f"hour {hour}", START + timedelta(hours=hour))
            for review_id, hour in edits
        ]
        write_tables(input_dir, reviews=rows)
        jobs.stream_insights(spark, input_dir, model=recorder.model(), output=output)
        latest_df = get_latest_insights(output.table("review_insights").read())
        return dict(latest_df.select("review_id", "review").collect())

    logs = {name: odd_tables[name] for name in ("prompt_log", "alias_log")}
    input_dir = write_tables(tmp_path / "tables", **logs)
    ingest_edits((1, 2), (2, 500), (3, 100))
    latest_reviews = ingest_edits((1, 1), (2, 0), (2, 5), (3, 50), (3, 200), (4, 0))
    assert latest_reviews == {1: "hour 2", 2: "hour 500", 3: "hour 200", 4: "hour 0"}
    backlog = jobs.insight_backlog(spark, output.over(input_dir))
    assert to_multiset(backlog.select("status", "cnt")) == to_multiset([("current", 4)])


def test_in_order_records_skip_insights_table_scan(
    spark, odd_tables, tmp_path, output, recorder
):
    def ingest_review(hour):
        write_tables(
            input_dir, reviews=[(1, 1, None, "text", START + timedelta(hours=hour))]
        )
        jobs.stream_insights(spark, input_dir, model=recorder.model(), output=output)

    logs = {name: odd_tables[name] for name in ("prompt_log", "alias_log")}
    input_dir = write_tables(tmp_path / "tables", **logs)
    ingest_review(0)
    corrupt_files(Path(output.path("review_insights")).rglob("*.parquet"))
    ingest_review(1)
    assert len(recorder.take()) == 2


def test_late_arriving_call_merges_two_bursts(spark, tmp_path, output):
    def ingest_calls(*calls):
        spans = [
            (
                second,
                trace_id,
                None,
                "chat",
                "llm",
                None,
                None,
                1,
                START + timedelta(seconds=second),
            )
            + (1, "", None, 1, 1, "rate_limited")
            for second, trace_id in calls
        ]
        input_dir = write_tables(tmp_path / "tables", trace_spans=spans)
        rows = jobs.stream_rate_limit_bursts(spark, input_dir, output=output).collect()
        return sorted(
            ((row.first_at - START).seconds, row.calls, row.traces) for row in rows
        )

    assert ingest_calls((0, 9), (500, 1), (530, 2), (650, 1)) == [
        (0, 1, 1),
        (500, 2, 2),
        (650, 1, 1),
    ]
    assert ingest_calls((590, 2)) == [(0, 1, 1), (500, 4, 2)]


def test_insights_in_later_batch_match_reviews_within_deadline(spark, tmp_path, output):
    def make_insight(review_id, delay):
        return (review_id, 1, None, "text", "{}", 1, START + delay)

    deadline = timedelta(hours=48)
    reviews = [(review_id, 1, None, "text", START) for review_id in (1, 2, 3)]
    input_dir = write_tables(tmp_path / "tables", reviews=reviews, review_insights=[])
    assert (
        jobs.stream_insight_delay(spark, input_dir, output=output)
        .filter("on_time")
        .isEmpty()
    )
    past_deadline = deadline + timedelta(microseconds=1)
    write_tables(
        input_dir,
        review_insights=[make_insight(1, deadline), make_insight(2, past_deadline)],
    )
    delays = jobs.stream_insight_delay(spark, input_dir, output=output)
    expected = [(1, deadline.total_seconds()), (2, None), (3, None)]
    assert to_multiset(delays.select("review_id", "delay_seconds")) == to_multiset(
        expected
    )


def test_stream_returns_empty_table_before_first_input_file(spark, tmp_path, output):
    (tmp_path / "review_insights.parquet").mkdir()
    assert jobs.stream_daily_sentiment(spark, tmp_path, output=output).isEmpty()
    write_tables(tmp_path, review_insights=[(1, 1, None, "text", None, 1, START)])
    assert (
        jobs.stream_daily_sentiment(spark, tmp_path, output=output).first().unusable
        == 1
    )


def test_each_reply_is_either_accepted_or_quarantined(spark, odd_dir, output):
    daily_stats = jobs.stream_reply_validation(spark, odd_dir, output=output)
    accepted = output.table("accepted_replies").read()
    quarantined = output.table("quarantined_replies").read()
    sql_template = """SELECT {} FROM review_insights LEFT JOIN strict_replies ON raw = insight
                 WHERE (readable AND defect IS NULL) IS {} TRUE"""
    accepted_columns = "review_id, sentiment, topics, has_feedback, summary"
    expected = query_duckdb(odd_dir, sql_template.format(accepted_columns, ""))
    assert to_multiset(accepted.select(*accepted_columns.split(", "))) == to_multiset(
        expected
    )
    quarantined_sql = sql_template.format(
        "review_id, insight, coalesce(defect, 'no_reply')", "NOT"
    )
    assert to_multiset(
        quarantined.select("review_id", "insight", "reason")
    ) == to_multiset(query_duckdb(odd_dir, quarantined_sql))
    assert to_multiset(output.table("validation_alerts").read()) == to_multiset(
        daily_stats.filter("alert").drop("alert")
    )


def test_stream_raises_when_output_exists_without_checkpoint(spark, odd_dir, output):
    output.table("latest_insights").append(spark.range(1), "batch-0")
    with pytest.raises(RuntimeError, match="_checkpoint is gone"):
        jobs.stream_latest_insights(spark, odd_dir, output=output)


def test_stream_restores_session_config_and_stops_queries(spark, odd_dir):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "8"}):
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        original_conf = spark.conf.getAll
        jobs.stream_daily_sentiment(spark, odd_dir)
        assert spark.conf.getAll == original_conf
    assert not spark.streams.active
