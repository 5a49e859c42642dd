import inspect
import json
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from insightmill import jobs
from insightmill.models import ChatReply, dry_run
from insightmill.operators.inference import complete, register_models, split_concurrency
from insightmill.operators.waves import in_waves
from insightmill.sources import Inputs
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    query_duckdb,
    peak_concurrency,
    stop_after_waves,
)

LATEST_TEXTS_SQL = "SELECT review FROM newest_reviews WHERE review IS NOT NULL"


def test_model_is_called_once_per_review_across_multiple_actions(
    spark, odd_dir, recorder
):
    result = jobs.extract_insights_traced(spark, odd_dir, model=recorder.model())
    result.orderBy("reply").collect()
    result.filter("sentiment = 'negative'").collect()
    requests = recorder.take()
    assert len(requests) == len(query_duckdb(odd_dir, LATEST_TEXTS_SQL))
    for request in requests:
        assert [message["role"] for message in request["messages"]] == ["user"]
        assert (request["temperature"], request["response_format"]) == (
            0,
            "json_object",
        )


def test_traces_use_review_as_root_request_and_feed_trace_summary(
    spark, odd_dir, output, recorder
):
    model = recorder.model(dry_run.extract_under_load, max_attempts=2, retry_wait=0)
    jobs.extract_insights_traced(spark, odd_dir, model=model, output=output)
    requests = recorder.take()
    spans = output.table("trace_spans").read()
    traces = jobs.trace_summary(spark, Inputs(tables={"trace_spans": spans})).collect()
    traced_reviews = [(json.loads(trace.request)["review"],) for trace in traces]
    assert to_multiset(traced_reviews) == to_multiset(
        query_duckdb(odd_dir, LATEST_TEXTS_SQL)
    )
    assert sum(trace.calls for trace in traces) == len(requests) > len(traces)
    for trace in traces:
        assert trace.pairable and trace.latency_ms >= 0
        succeeded = trace.error_code is None
        assert succeeded == (trace.response is not None) == (trace.input_tokens > 0)
    traced_prompts = spans.filter("span_type = 'llm'").select("request")
    assert to_multiset(traced_prompts) == to_multiset(
        (request["prompt"],) for request in requests
    )


@pytest.mark.parametrize("limit", [1, 3, 20])
def test_concurrent_calls_do_not_exceed_max_in_flight(spark, recorder, limit):
    model = recorder.model(delay=0.05, max_in_flight=limit)
    complete(
        spark.range(8 * limit, numPartitions=16), F.col("id").cast("string"), model
    ).collect()
    assert min(limit, 2) <= peak_concurrency(recorder.take()) <= limit


def test_split_concurrency_uses_over_half_of_limit_without_exceeding_it(spark):
    for limit in range(1, 200):
        tasks, threads = split_concurrency(
            spark, replace(dry_run.EXTRACTOR, max_in_flight=limit)
        )
        assert limit / 2 < tasks * threads <= limit


def test_task_retry_does_not_drop_or_duplicate_rows(spark, odd_dir):
    def connect():
        task_context = TaskContext.get()
        if task_context.partitionId() % 2 == 0 and task_context.attemptNumber() == 0:
            raise OSError("stands for a lost executor")
        return dry_run.extract

    result = jobs.batch_insights(
        spark, odd_dir, model=replace(dry_run.EXTRACTOR, connect=connect)
    )
    assert_matches_sql(result, jobs.batch_insights, odd_dir)


def test_invalid_utf8_prompt_does_not_fail_job(spark, recorder):
    completions = complete(
        spark.range(1), F.expr("string(X'6F6BFF')"), recorder.model()
    )
    completions.select("reply").collect()
    assert [request["prompt"] for request in recorder.take()] == ["ok�"]


def test_sql_calls_models_by_name(spark, recorder):
    upper_model = recorder.model(
        lambda request: ChatReply([request.prompt.upper()]), name="upper"
    )
    double_model = recorder.model(
        lambda request: ChatReply([request.prompt * 2]), name="double"
    )
    register_models(spark, upper_model, double_model)
    replies = spark.sql(
        "SELECT query_model(*) FROM VALUES ('upper', 'a'), ('double', 'b'), ('upper', NULL)"
    )
    assert to_multiset(replies) == to_multiset([("A",), ("bb",), (None,)])
    assert len(recorder.take()) == 2
    with pytest.raises(PythonException, match="unknown model 'other'"):
        spark.sql("SELECT query_model('other', 'a')").collect()


def test_sql_filtering_and_selecting_reply_calls_model_once_per_review(
    spark, odd_dir, recorder
):
    result = jobs.sql_model_query(spark, odd_dir, model=recorder.model())
    assert result.count() == len(result.collect()) > 0
    assert len(recorder.take()) == len(query_duckdb(odd_dir, LATEST_TEXTS_SQL))


def test_replayed_prompts_use_the_callers_settings(spark, odd_dir, output, recorder):
    model = recorder.model(
        temperature=0.7, response_format=None, max_attempts=2, retry_wait=0
    )
    result = jobs.complete_prompts(spark, odd_dir, model=model, output=output).collect()
    requests = recorder.take()
    assert {(r["temperature"], r["response_format"]) for r in requests} == {(0.7, None)}
    attempts = (
        output.table("completions").read().selectExpr("inline(attempts)").collect()
    )
    assert len(requests) == len(attempts) == sum(row.attempts for row in result)
    assert {attempt.error_code for attempt in attempts} == {None, "too_long"}


def test_waves_contain_each_row_exactly_once(spark):
    df = spark.range(100).selectExpr("id DIV 2 AS id")
    model = replace(dry_run.EXTRACTOR, rows_per_wave=30)
    waves = [wave.collect() for wave in in_waves(df, model)]
    assert len(waves) == 4
    assert to_multiset(row for wave in waves for row in wave) == to_multiset(df)


def test_shadow_run_calls_once_per_review_and_alias(spark, odd_dir, recorder):
    jobs.shadow_compare_aliases(spark, odd_dir, model=recorder.model()).collect()
    assert len(recorder.take()) == 2 * len(query_duckdb(odd_dir, LATEST_TEXTS_SQL))


@pytest.mark.parametrize(
    ("job", "parameter", "respond"),
    [
        (jobs.extract_insights_traced, "model", dry_run.extract),
        (jobs.incremental_insights, "model", dry_run.extract),
        (jobs.sql_model_query, "model", dry_run.extract),
        (jobs.model_judge, "judge_model", dry_run.judge),
    ],
)
def test_resumed_job_does_not_resend_completed_prompts(
    spark, odd_dir, output, recorder, monkeypatch, job, parameter, respond
):
    def run(rows_per_wave=None):
        model = recorder.model(respond, rows_per_wave=rows_per_wave)
        return job(spark, odd_dir, output=output, **{parameter: model})

    def take_prompts():
        return {request["prompt"] for request in recorder.take()}

    with pytest.raises(SimulatedCrash), stop_after_waves(monkeypatch, 2):
        run(rows_per_wave=6)
    sent_before_crash = take_prompts()
    assert_matches_sql(run(), job, odd_dir)
    sent_after_resume = take_prompts()
    assert (
        sent_before_crash
        and sent_after_resume
        and not sent_before_crash & sent_after_resume
    )


def test_completed_run_is_not_reused(spark, odd_dir, output, recorder):
    for _ in range(2):
        jobs.extract_with_alias(spark, odd_dir, model=recorder.model(), output=output)
        assert len(recorder.take()) == len(query_duckdb(odd_dir, LATEST_TEXTS_SQL))


def test_jobs_require_explicit_model_when_writing_output(spark, odd_dir, output):
    for name in jobs.__all__:
        if {"model", "judge_model"} & set(
            inspect.signature(getattr(jobs, name)).parameters
        ):
            with pytest.raises(TypeError, match="with an output, .* needs .*model"):
                getattr(jobs, name)(spark, odd_dir, output=output)


def test_sql_respects_concurrency_limit_or_raises(spark, recorder):
    numbers = spark.range(24, numPartitions=8)
    register_models(
        spark, recorder.model(delay=0.03, max_in_flight=1), views={"numbers": numbers}
    )
    query_prefix = "SELECT query_model('recorded', string(id)) FROM "
    assert len(spark.sql(query_prefix + "numbers WHERE id > 3").collect()) == 20
    with pytest.raises(PythonException, match="may be called from 1 tasks"):
        spark.sql(query_prefix + "range(0, 24, 1, 8)").collect()
    assert peak_concurrency(recorder.take()) == 1
