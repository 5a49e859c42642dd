"""Test report jobs on small synthetic datasets against manually computed results."""

import json
from datetime import date, datetime, timedelta

import pytest

from insightmill import jobs
from insightmill.sources.schemas import COLUMNS
from tests.odd_tables import reply
from tests.support import to_multiset, write_tables

MONDAY = date(2025, 3, 3)
SUNDAY = date(2025, 3, 2)
PROMPT_NAME = "insight_extractor"


def at(seconds):
    return datetime(2025, 3, 3) + timedelta(seconds=seconds)


def span(span_id, offset_seconds=0, **overrides):
    defaults = {
        "trace_id": 1,
        "span_name": "chat",
        "span_type": "llm",
        "model_name": "m",
    }
    row = {
        "span_id": span_id,
        "started_at": at(offset_seconds),
        **defaults,
        **overrides,
    }
    return tuple(map(row.get, COLUMNS["trace_spans"]))


def insight(
    review_id, response, offset_seconds=0, shop=1, day=MONDAY, text="text", version=1
):
    return (review_id, shop, day, text, response, version, at(offset_seconds))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: to_multiset(
        job(spark, write_tables(tmp_path, **tables))
    )


def test_peak_concurrency_treats_back_to_back_calls_as_non_overlapping(run):
    calls = [
        (1, -1, 3000),
        (2, 0, 1000),
        (2, 0, 1000),
        (3, 1, 5000),
        (4, 2, 1000),
        (5, 2, 0),
    ]
    spans = [
        span(span_id, offset, latency_ms=latency) for span_id, offset, latency in calls
    ]
    assert run(jobs.peak_call_concurrency, trace_spans=spans) == to_multiset(
        [("m", SUNDAY, 1, 1, at(-1)), ("m", MONDAY, 3, 2, at(0))]
    )


def test_token_rate_window_crosses_midnight_and_excludes_lower_bound(run):
    spans = [
        span(1, -30, input_tokens=100),
        span(2, 0, input_tokens=1, output_tokens=2),
        span(3, 30, error_code="rate_limited"),
        span(4, 30, output_tokens=4),
    ]
    assert run(jobs.peak_token_rate, trace_spans=spans) == to_multiset(
        [("m", SUNDAY, 1, 100, 0), ("m", MONDAY, 3, 103, 1)]
    )


def test_failed_calls_count_for_tokens_but_not_for_latency(run):
    spans = [span(n, latency_ms=10 * n, input_tokens=1) for n in range(1, 22)]
    spans += [
        span(30, latency_ms=9000, input_tokens=5, output_tokens=2, error_code="timeout")
    ] * 2
    assert run(jobs.daily_token_usage, trace_spans=spans) == to_multiset(
        [(MONDAY, "m", None, 22, 1, 26, 2, 110.0, 200)]
    )


def test_judge_rule_agreement_metrics(run):
    votes = (
        [(1, "pass")] * 4
        + [(1, "fail")] * 2
        + [(2, "fail")] * 3
        + [(2, "pass"), (1, "PASS")]
    )
    assert run(
        jobs.judge_rule_agreement,
        golden_reviews=[(1, "text", "positive", [])],
        eval_outputs=[(1, 1, 1, "text", reply(), None), (2, 1, 1, "text", "{", None)],
        verdicts=[
            (n, output_id, "sentiment_correctness", "m", verdict, None, at(0))
            for n, (output_id, verdict) in enumerate(votes)
        ],
    ) == to_multiset([("m", 4, 1, 2, 3, 0.7, 0.4)])


def test_negative_alert_baseline_uses_only_other_franchises(run):
    rows = [
        insight(n, reply("negative"), day=MONDAY + timedelta(n % 7)) for n in range(16)
    ]
    rows += [
        insight(20, reply("negative"), shop=2),
        insight(21, reply("neutral"), shop=2),
    ]
    rows += [
        insight(21, reply("negative"), -1, shop=2),
        insight(22, reply("mixed"), shop=2),
    ]
    assert run(jobs.franchise_negative_alerts, review_insights=rows) == to_multiset(
        [(1, MONDAY, 16, 16, 0.5, 4.0, True), (2, MONDAY, 2, 1, 1.0, None, False)]
    )


def test_topic_drift_requires_consecutive_weeks(run):
    weeks = {
        0: ["price", "price", "price", "service", "queue"],
        7: ["service"],
        21: ["atmosphere"],
    }
    rows = [
        insight(n, reply(topics=weeks[n]), day=MONDAY + timedelta(n)) for n in weeks
    ]
    golden = [(1, "text", "positive", ["price", "service"])]
    assert run(
        jobs.weekly_topic_drift, review_insights=rows, golden_reviews=golden
    ) == to_multiset(
        [
            (MONDAY, 4, None, 0.25),
            (date(2025, 3, 10), 1, 0.75, 0.5),
            (date(2025, 3, 24), 1, None, 1.0),
        ]
    )


def test_flip_matrix_compares_consecutive_insights_with_same_text(run):
    rows = [
        *[insight(1, reply("positive"), 0)] * 2,
        insight(1, reply("negative"), 1, version=2),
        insight(1, reply("positive"), 2, version=2, text="edited"),
        *[insight(2, reply("neutral"), 0), insight(2, "unreadable", 1, version=2)],
        *[insight(3, reply(), 0), insight(3, reply(), 1, version=2)],
        *[
            insight(4, reply(), 0),
            insight(4, None, 1),
            insight(4, reply("negative"), 2),
        ],
    ]
    assert run(jobs.version_flip_matrix, review_insights=rows) == to_multiset(
        [(1, 2, 3, 2, 1, 2 / 3)]
    )


@pytest.mark.parametrize("review_id", [1, None])
@pytest.mark.parametrize("steps", [4, 400])
def test_flip_matrix_deduplicates_rare_and_frequent_reviews(run, review_id, steps):
    timestamps = [None, *(at(7 * n) for n in range(steps))]
    rows = [
        (
            review_id,
            1,
            None,
            "text",
            reply(("positive", "negative")[n % 2]),
            None,
            timestamp,
        )
        for n, timestamp in enumerate(timestamps)
    ]
    rows += [
        (2, 1, None, "", "unreadable", 1, timestamp) for timestamp in timestamps[1:3]
    ]
    rows += [(3, 1, None, None, reply(), 1, timestamp) for timestamp in timestamps[1:3]]
    assert run(jobs.version_flip_matrix, review_insights=rows * 3) == to_multiset(
        [(None, None, steps, steps, steps, 1.0), (1, 1, 1, 0, 0, 0.0)]
    )


def test_production_period_starts_only_on_version_change(run):
    assignments = [(1, 0), (1, 5), (2, 10), (1, 20)]
    log = [
        (time, PROMPT_NAME, "production", version, at(time))
        for version, time in assignments
    ]
    rows = [insight(1, reply(), -1), insight(2, reply(), 0), insight(3, None, 10)]
    rows += [insight(4, reply(), 19, version=2)]
    assert run(
        jobs.production_period_quality, alias_log=log, review_insights=rows
    ) == to_multiset(
        [
            (1, 1, at(0), at(10), 1, 0, 1.0, None),
            (2, 2, at(10), at(20), 2, 1, 0.5, -0.5),
            (3, 1, at(20), None, 0, 0, None, None),
        ]
    )


def test_accuracy_uses_latest_production_and_eval_replies(run):
    insights = [
        insight(1, reply("negative"), 0, text="a"),
        insight(2, reply(), 1, text="a"),
    ]
    insights += [insight(3, None, 2, text="a"), insight(4, reply(), text="b")]
    assert run(
        jobs.production_accuracy,
        golden_reviews=[
            (1, "a", "positive", []),
            (2, "b", "neutral", []),
            (3, "a", None, []),
        ],
        review_insights=insights,
        eval_runs=[(1, None, "run", 2, at(0))],
        eval_outputs=[(1, 1, 1, "a", "{", None), (2, 1, 1, "a", reply(), None)],
    ) == to_multiset([(1, 2, 0.5, 0, None), (2, 0, None, 1, 1.0)])


def test_backlog_assigns_first_matching_status(run):
    reviews = [(n, 1, MONDAY, "text", at(0)) for n in range(1, 6)] + [
        (2, 1, SUNDAY, "new", at(1))
    ]
    rows = [
        insight(2, None),
        insight(3, None),
        insight(4, "x"),
        insight(5, "x", version=None),
    ]
    assert run(
        jobs.insight_backlog,
        reviews=reviews,
        review_insights=[*rows, insight(6, "x", shop=None)],
        alias_log=[(1, PROMPT_NAME, "production", 1, at(0))],
    ) == to_multiset(
        [
            (1, status, 1, MONDAY)
            for status in ("missing", "failed", "current", "outdated")
        ]
        + [(1, "edited", 1, SUNDAY), (None, "orphan", 1, MONDAY)]
    )


def test_golden_set_audit_reports_all_problems_per_example(run):
    golden = [
        (1, "clean", "neutral", ["price"]),
        (2, " \t", "Positive", ["price", "price"]),
        (3, "twice", "positive", ["service"]),
        (4, "twice", "negative", ["service"]),
    ]
    assert run(jobs.golden_set_audit, golden_reviews=golden) == to_multiset(
        [(2, "blank_review"), (2, "bad_sentiment"), (2, "bad_topics")]
        + [
            (n, problem)
            for n in (3, 4)
            for problem in ("repeated_text", "conflicting_sentiment")
        ]
    )


def test_dry_run_judge_allows_extra_topic_only_if_review_mentions_it(run):
    answer = reply(topics=["service", "price"])
    assert run(
        jobs.topics_relevance_by_model,
        judges=[("topics_relevance", "{{inputs}} {{outputs}} {{expectations}}")],
        golden_reviews=[(1, "text", "positive", ["service"])],
        eval_outputs=[
            (1, 1, 1, "kind, fair price", answer, None),
            (2, 1, 1, "kind", answer, None),
        ],
    ) == to_multiset(
        [(1, 1, "pass", None, "fail", True), (2, 1, "fail", None, "fail", False)]
    )


def test_logged_predictions_are_attributed_to_last_llm_call(spark, tmp_path, output):
    def make_root_span(trace_id, review, response):
        request = json.dumps({"review": review})
        overrides = {"span_type": "chain", "request": request, "response": response}
        return span(trace_id, trace_id=trace_id, **overrides)

    spans = [
        *[make_root_span(1, "é", reply())] * 2,
        *[span(11, 5, model_name="last", prompt_version=2), span(12, 4)],
        make_root_span(2, "é", reply("negative", ["service", 3])),
        span(21, trace_id=2, model_name="last", prompt_version=2),
        *[make_root_span(3, 7, reply()), make_root_span(4, "é", None)],
    ]
    golden = [
        (1, "é", "negative", []),
        (2, "é", "positive", ["service"]),
        (3, "7", "positive", []),
    ]
    folder = write_tables(tmp_path, trace_spans=spans, golden_reviews=golden)
    assert to_multiset(
        jobs.evaluate_logged_traces(spark, folder, output=output)
    ) == to_multiset(
        [
            ("last", 2, "schema_compliance", 2, 0.5),
            ("last", 2, "sentiment_correctness", 2, 0.5),
            ("last", 2, "topics_relevance", 2, 1.0),
            (None, None, "schema_compliance", 1, 1.0),
        ]
    )
    failures = output.table("trace_verdicts").read().filter("verdict = 'fail'")
    assert [row.trace_id for row in failures.collect()] == [2, 2]
