import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from insightmill import jobs
from insightmill.operators.metrics import detect_degradation
from insightmill.plans.monitoring.dashboard import sentiment_counts_table
from insightmill.plans.monitoring.replies import InvalidReplyError
from insightmill.sources import Inputs, read_table
from tests.odd_tables import START, reply
from tests.support import to_multiset, query_duckdb, write_tables

SENTIMENT_COUNTS_SQL = (
    "SELECT review_date, sentiment, count(*) FROM newest_insights GROUP BY ALL"
)


@pytest.mark.parametrize("job", [jobs.sentiment_distribution, jobs.topic_distribution])
def test_distributions_are_sorted_by_count_descending(spark, odd_dir, job):
    counts = [row.cnt for row in job(spark, odd_dir).collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    ("job", "table", "kept"),
    [
        (jobs.daily_metrics, "daily_metrics", "true"),
        (jobs.detect_degradation, "degradation_alerts", "degraded"),
    ],
)
def test_rerun_overwrites_rows_instead_of_appending(
    spark, odd_dir, output, job, table, kept
):
    job(spark, odd_dir, output=output)
    result = job(spark, odd_dir, output=output).filter(kept)
    assert (
        to_multiset(output.table(table).read())
        == to_multiset(result)
        != to_multiset([])
    )


@pytest.mark.parametrize(
    ("options", "flagged_days"),
    [
        ({}, [3]),
        ({"tolerance": 0.05}, [2, 3]),
        ({"lookback_days": 30}, [3, 20]),
        ({"worse_when": {"valid_share": "higher"}}, [4]),
        ({"worse_when": {}}, []),
    ],
)
def test_detect_degradation_respects_options(spark, options, flagged_days):
    shares = spark.sql(
        """SELECT make_date(2025, 1, day) AS review_date, 'valid_share' AS metric,
                  double(s) AS share
           FROM VALUES (1, 0.8), (2, 0.7), (3, 0.5), (4, 0.9), (20, 0.1) AS t(day, s)"""
    )
    flagged = detect_degradation(shares, **options).filter("degraded").collect()
    assert sorted(row.review_date.day for row in flagged) == flagged_days


def test_merge_matches_full_recompute_and_is_idempotent(spark, odd_dir, output):
    table = sentiment_counts_table(output)
    assert not jobs.merge_late_metrics(spark, odd_dir, output=output).isEmpty()
    assert jobs.merge_late_metrics(spark, odd_dir, output=output).isEmpty()
    assert to_multiset(table.read()) == to_multiset(
        query_duckdb(odd_dir, SENTIMENT_COUNTS_SQL)
    )


def test_merge_backfills_missed_runs_and_writes_only_changes(spark, tmp_path, output):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)

    def make_row(review_id, day, sentiment, offset_days):
        return (
            review_id,
            1,
            day,
            "text",
            reply(sentiment),
            1,
            START + timedelta(days=offset_days),
        )

    folder = write_tables(
        tmp_path,
        review_insights=[
            make_row(1, monday, "neutral", 0),
            make_row(2, tuesday, "positive", 1),
        ],
    )
    jobs.merge_late_metrics(spark, folder, output=output)
    write_tables(
        folder,
        review_insights=[
            make_row(2, tuesday, "negative", 2),
            make_row(3, tuesday, "negative", 3),
        ],
    )
    assert to_multiset(
        jobs.merge_late_metrics(spark, folder, output=output)
    ) == to_multiset(
        [(tuesday, "positive", 1, 0, "delete"), (tuesday, "negative", 0, 2, "insert")]
    )
    table = sentiment_counts_table(output)
    assert to_multiset(table.read()) == to_multiset(
        query_duckdb(folder, SENTIMENT_COUNTS_SQL)
    )
    last_write = spark.read.parquet(table.folders()[-1])
    assert {row.review_date for row in last_write.collect()} == {tuesday}


@pytest.mark.parametrize("arrival", ["new file", "rewritten file", "frame"])
def test_merge_handles_late_rows_with_older_or_equal_timestamps(
    spark, tmp_path, output, arrival
):
    day = date(2025, 3, 3)

    def make_row(review_id, sentiment, offset_days):
        return (
            review_id,
            1,
            day,
            "text",
            reply(sentiment),
            1,
            START + timedelta(days=offset_days),
        )

    initial_rows = [make_row(1, "neutral", 0), make_row(2, "neutral", 5)]
    late_rows = [make_row(3, "neutral", 0), make_row(4, "neutral", 5)]
    late_rows += [make_row(2, "positive", 3), make_row(1, "negative", 1)]
    folder = write_tables(tmp_path / "first", review_insights=initial_rows)
    jobs.merge_late_metrics(spark, folder, output=output)
    if arrival == "rewritten file":
        source = folder = write_tables(
            tmp_path / "second", review_insights=initial_rows + late_rows
        )
    else:
        source = write_tables(folder, review_insights=late_rows + initial_rows[:1])
    if arrival == "frame":
        source = Inputs(
            tables={"review_insights": read_table(spark, folder, "review_insights")}
        )
    assert to_multiset(
        jobs.merge_late_metrics(spark, source, output=output)
    ) == to_multiset(
        [(day, "neutral", 2, 3, "update"), (day, "negative", 0, 1, "insert")]
    )
    assert to_multiset(sentiment_counts_table(output).read()) == to_multiset(
        query_duckdb(folder, SENTIMENT_COUNTS_SQL)
    )


def test_invalid_replies_are_quarantined_and_can_fail_the_job(spark, odd_dir, output):
    with pytest.raises(InvalidReplyError, match="invalid_replies"):
        jobs.parse_json_strict(spark, odd_dir, fail_on_invalid=True, output=output)
    expected_sql = """SELECT DISTINCT review_id, processed_at, insight
                 FROM review_insights JOIN strict_replies ON raw = insight WHERE NOT is_json"""
    assert to_multiset(output.table("invalid_replies").read()) == to_multiset(
        query_duckdb(odd_dir, expected_sql)
    )


def test_export_writes_readable_json_lines_and_overwrites_on_rerun(
    spark, odd_dir, output
):
    jobs.export_insights_json(spark, odd_dir, output=output)
    result = jobs.export_insights_json(spark, odd_dir, output=output).collect()
    folder = f"{output.root}/insights_json"
    assert spark.read.json(folder).count() == len(result)
    text = "".join(
        file.read_text(encoding="utf-8") for file in Path(folder).glob("*.json")
    )
    assert "日本語" in text
    records = sorted(
        (json.loads(line) for line in text.splitlines()),
        key=lambda record: record["review_id"],
    )
    assert records == [
        {"review_id": key, "insight": json.loads(insight)}
        for key, insight in sorted(result)
    ]
