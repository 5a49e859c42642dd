from datetime import timedelta

import pytest

from insightmill import jobs
from insightmill.models import Model
from insightmill.models.dry_run import EXTRACTOR
from insightmill.operators.reviews import enforce_delivery_order
from insightmill.plans.inference import deployment
from insightmill.registry import PromptRegistry
from insightmill.sources import Inputs, Warehouse, read_table
from tests.odd_tables import START, reply
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    with_read_counter,
    query_duckdb,
    stop_after_waves,
    stop_after_write,
    write_tables,
)


def prompt_logs(tables):
    return {name: tables[name] for name in ("prompt_log", "alias_log")}


def get_backlog_statuses(spark, source, output):
    backlog = jobs.insight_backlog(spark, output.over(source), output=output)
    return {row.status for row in backlog.collect()}


def test_batch_reads_and_publishes_catalog_tables(spark, odd_dir, tmp_path, recorder):
    read_table(spark, odd_dir, "reviews").drop("ingested_at").createOrReplaceTempView(
        "feed"
    )
    output = Warehouse(spark, str(tmp_path), schema="bakery")
    source = Inputs(odd_dir, {"reviews": "feed"})
    jobs.batch_insights(spark, source, model=recorder.model(), output=output)
    assert [(len(recorder.take()),)] == query_duckdb(
        odd_dir, "SELECT count(review) FROM reviews"
    )
    published = spark.table("bakery.review_insights").drop(
        "processed_at", "ingested_at"
    )
    assert_matches_sql(published, jobs.batch_insights, odd_dir)
    published_inputs = Inputs(tables={"review_insights": "bakery.review_insights"})
    jobs.topic_distribution(spark, published_inputs).collect()
    assert not recorder.take()
    assert "negative" in spark.sql("SELECT query_model('recorded', 'stale')").first()[0]


def test_failed_batch_preserves_table_and_next_batch_uses_updated_alias(
    spark, odd_dir, output
):
    def raise_credentials_error():
        raise OSError("no credentials")

    jobs.batch_insights(spark, odd_dir, model=EXTRACTOR, output=output)
    PromptRegistry(spark, odd_dir, output).set_alias(
        "insight_extractor", "production", 4
    )
    with pytest.raises(Exception, match="no credentials"):
        jobs.batch_insights(
            spark,
            odd_dir,
            model=Model("broken", raise_credentials_error),
            output=output,
        )
    table = output.table("review_insights")
    after_failure = table.read().drop("processed_at", "ingested_at")
    assert_matches_sql(after_failure, jobs.batch_insights, odd_dir)
    jobs.batch_insights(spark, odd_dir, model=EXTRACTOR, output=output)
    expected = query_duckdb(odd_dir, "SELECT 4 FROM reviews")
    assert to_multiset(table.read().select("prompt_version")) == to_multiset(expected)


def test_chunked_batch_matches_single_pass(spark, odd_dir, recorder):
    result = jobs.batch_insights(spark, odd_dir, model=recorder.model(rows_per_wave=70))
    assert_matches_sql(result, jobs.batch_insights, odd_dir)
    assert [(len(recorder.take()),)] == query_duckdb(
        odd_dir, "SELECT count(review) FROM reviews"
    )


def test_max_rows_applies_before_model_calls(spark, odd_dir, recorder):
    rows = jobs.batch_insights(
        spark, odd_dir, model=recorder.model(), max_rows=7
    ).collect()
    assert len(rows) == 7
    assert len(recorder.take()) == sum(row.review is not None for row in rows)


def test_resumed_batch_calls_model_once_per_row_when_source_grows(
    spark, odd_tables, tmp_path, output, recorder, monkeypatch
):
    def append_reviews(ids):
        return write_tables(
            tmp_path / "t", reviews=[(n, 1, None, f"text {n}", START) for n in ids]
        )

    def run_batch(model):
        return jobs.batch_insights(spark, folder, model=model, output=output)

    folder = write_tables(append_reviews(range(40)), **prompt_logs(odd_tables))
    run_batch(EXTRACTOR)
    original_rows = to_multiset(output.table("review_insights").read())
    with pytest.raises(SimulatedCrash), stop_after_waves(monkeypatch, 2):
        run_batch(recorder.model(rows_per_wave=10))
    assert to_multiset(output.table("review_insights").read()) == original_rows
    calls_before_crash = len(recorder.take())
    append_reviews(range(40, 45))
    assert_matches_sql(
        run_batch(recorder.model(rows_per_wave=10)), jobs.batch_insights, folder
    )
    assert 0 < calls_before_crash < calls_before_crash + len(recorder.take()) == 45


def test_incremental_run_is_idempotent_after_crash(
    spark, odd_dir, output, recorder, monkeypatch
):
    def run_incremental():
        return jobs.incremental_insights(
            spark, odd_dir, model=recorder.model(), output=output
        )

    with pytest.raises(SimulatedCrash), stop_after_write(
        monkeypatch, "review_insights", count=2
    ):
        run_incremental()
    assert run_incremental().isEmpty() and run_incremental().isEmpty()
    stored = read_table(spark, output.over(), "review_insights")
    original = read_table(spark, odd_dir, "review_insights")
    added = stored.exceptAll(original).drop("processed_at")
    assert original.exceptAll(stored).isEmpty()
    assert_matches_sql(added, jobs.incremental_insights, odd_dir)
    assert len(recorder.take()) == added.filter("review IS NOT NULL").count()


def test_incremental_run_reads_only_new_files_until_table_is_overwritten(
    spark, odd_tables, tmp_path, output, monkeypatch
):
    def run_incremental():
        added = jobs.incremental_insights(spark, folder, model=EXTRACTOR, output=output)
        return (
            sorted(row.review_id for row in added.collect()),
            captured_inputs.pop().count(),
        )

    captured_inputs = []
    original_filter = deployment._unanswered
    monkeypatch.setattr(
        deployment,
        "_unanswered",
        lambda new, old: captured_inputs.append(new) or original_filter(new, old),
    )
    reviews = [
        (review_id, 1, None, "text", START) for review_id in (5000, 5001, 5002, 5000, 1)
    ]
    logs = prompt_logs(odd_tables)
    folder = write_tables(
        tmp_path / "a feed", reviews=reviews[:3], review_insights=[], **logs
    )
    assert run_incremental() == ([5000, 5001, 5002], 3)
    write_tables(folder, reviews=reviews[3:])
    assert run_incremental() == ([1], 2)
    jobs.batch_insights(spark, folder, model=EXTRACTOR, output=output, max_rows=0)
    assert run_incremental() == ([1, 5000, 5001, 5002], 5)


def test_new_review_detection_scans_source_twice(spark):
    reviews, read_counter = with_read_counter(
        spark.range(50).selectExpr("id AS review_id", "0 AS ingested_at")
    )
    new_reviews = deployment._unanswered(reviews, spark.range(48).toDF("review_id"))
    assert to_multiset(new_reviews) == to_multiset([(48, 0), (49, 0)])
    assert read_counter.value == 2 * 50


def test_incremental_run_skips_null_ids_and_deduplicates_by_id(
    spark, odd_tables, tmp_path
):
    later = START + timedelta(1)
    review_rows = [
        (None, "no id", START),
        (1, "stored", START),
        *[(2, "first", START), (2, "edited", later), (2, "edited", later)],
        *[(3, "first", START), (3, None, later)],
        (-5000, "", START),
    ]
    folder = write_tables(
        tmp_path,
        reviews=[
            (key, 1, None, text, ingested_at) for key, text, ingested_at in review_rows
        ],
        review_insights=[
            (key, 1, None, "stored", None, 1, START) for key in (None, 1, 1)
        ],
        **prompt_logs(odd_tables),
    )
    added = jobs.incremental_insights(spark, folder).select("review_id", "review")
    assert to_multiset(added) == to_multiset([(2, "edited"), (3, None), (-5000, "")])


def test_enforce_delivery_order_backdates_superseded_rows_in_two_scans(spark):
    first, second, third = (START + timedelta(days) for days in range(3))
    unedited = [
        (2, first, third),
        (2, first, third),
        (None, first, third),
        (None, second, third),
    ]
    rows = [(1, first, third), (1, second, third), *unedited]
    schema = "review_id bigint, ingested_at timestamp_ntz, processed_at timestamp_ntz"
    insights, read_counter = with_read_counter(spark.createDataFrame(rows, schema))
    expected = [(1, first, second), (1, second, third), *unedited]
    assert to_multiset(enforce_delivery_order(insights)) == to_multiset(expected)
    assert read_counter.value == 2 * len(rows)


def test_cache_miss_calls_model_once_per_text_and_stores_reply(
    spark, odd_dir, output, recorder
):
    first_run = jobs.cached_insights(
        spark, odd_dir, model=recorder.model(), output=output
    ).collect()
    texts = dict(query_duckdb(odd_dir, "SELECT review_id, review FROM newest_reviews"))
    cache_misses = {
        texts[row.review_id]: row.insight for row in first_run if row.origin == "model"
    }
    assert len(recorder.take()) == len(cache_misses) > 0
    second_run = jobs.cached_insights(
        spark, odd_dir, model=recorder.model(), output=output
    )
    assert to_multiset(second_run.drop("origin")) == to_multiset(
        (row.review_id, row.insight) for row in first_run
    )
    assert second_run.filter("origin = 'model' AND insight IS NOT NULL").isEmpty()
    assert len(recorder.take()) == list(cache_misses.values()).count(None)


def test_backfill_resumes_without_reprocessing_updated_rows(
    spark, odd_dir, output, recorder, monkeypatch
):
    def run_backfill(**model_options):
        model = recorder.model(**model_options)
        return jobs.redeploy_backfill(spark, odd_dir, model=model, output=output)

    with pytest.raises(SimulatedCrash), stop_after_waves(monkeypatch, 1):
        run_backfill(rows_per_wave=10)
    sent_prompts = {request["prompt"] for request in recorder.take()}
    assert_matches_sql(run_backfill(), jobs.redeploy_backfill, odd_dir)
    assert sent_prompts and sent_prompts.isdisjoint(
        request["prompt"] for request in recorder.take()
    )
    assert run_backfill().filter("outcome = 'updated'").isEmpty()


def test_retry_merges_repaired_rows_and_quarantines_unrepaired(
    spark, odd_dir, output, recorder
):
    first_run = jobs.retry_failed_insights(
        spark, odd_dir, model=recorder.model(), output=output
    )
    assert len(recorder.take()) == first_run.filter("outcome != 'no_input'").count()
    repaired = first_run.filter("outcome = 'repaired'")
    unrepaired = first_run.filter("outcome != 'repaired'")
    stored = output.table("review_insights").read()
    current = stored.select("review_id", "insight", "prompt_version")
    assert to_multiset(repaired.drop("outcome")) < to_multiset(current)
    assert to_multiset(
        output.table("unusable_insights").read().drop("review")
    ) == to_multiset(unrepaired)
    second_run = jobs.retry_failed_insights(
        spark, odd_dir, model=EXTRACTOR, output=output
    )
    assert to_multiset(second_run) == to_multiset(unrepaired)


def test_retry_processes_rows_added_since_last_run(spark, odd_tables, tmp_path, output):
    logs = prompt_logs(odd_tables)
    folder = write_tables(
        tmp_path, review_insights=[(1, 1, None, "ok", reply(), 1, START)], **logs
    )
    assert jobs.retry_failed_insights(
        spark, folder, model=EXTRACTOR, output=output
    ).isEmpty()
    later = START.replace(month=4)
    write_tables(
        folder, review_insights=[(key, 1, None, "ok", None, 1, later) for key in (1, 2)]
    )
    outcomes = jobs.retry_failed_insights(spark, folder, model=EXTRACTOR, output=output)
    assert to_multiset(outcomes.select("review_id", "outcome")) == to_multiset(
        [(1, "repaired"), (2, "repaired")]
    )


@pytest.mark.parametrize("job", [jobs.batch_insights, jobs.stream_insights])
def test_full_run_clears_backlog_and_later_jobs_make_no_model_calls(
    spark, odd_dir, output, recorder, job
):
    job(spark, odd_dir, model=EXTRACTOR, output=output)
    assert get_backlog_statuses(spark, odd_dir, output) == {"current", "failed"}
    for next_job in (jobs.incremental_insights, jobs.stream_insights):
        next_job(spark, odd_dir, model=recorder.model(), output=output)
    assert not recorder.take()


def test_restarted_stream_skips_reviews_processed_by_incremental_run(
    spark, odd_tables, tmp_path, output, recorder
):
    def run_and_count_calls(job):
        job(spark, folder, model=recorder.model(), output=output)
        return len(recorder.take())

    first_batch, second_batch = (
        [(review_id, 1, None, "fresh", START)] for review_id in (1, 2)
    )
    folder = write_tables(
        tmp_path / "tables", reviews=first_batch, **prompt_logs(odd_tables)
    )
    assert run_and_count_calls(jobs.stream_insights) == 1
    write_tables(folder, reviews=second_batch)
    assert (
        run_and_count_calls(jobs.incremental_insights),
        run_and_count_calls(jobs.stream_insights),
    ) == (1, 0)
    assert output.table("review_insights").read().count() == 2


@pytest.mark.parametrize("job", [jobs.retry_failed_insights, jobs.redeploy_backfill])
def test_reports_include_repaired_insights(spark, odd_tables, tmp_path, output, job):
    failed = [
        (1, 1, None, "stale", None, None, START + timedelta(days)) for days in (0, 1)
    ]
    unchanged = (2, 1, None, None, reply(), None, START)
    folder = write_tables(
        tmp_path, review_insights=[*failed, unchanged], **prompt_logs(odd_tables)
    )
    for _ in range(2):
        job(spark, folder, model=EXTRACTOR, output=output)
        report = jobs.sentiment_distribution(spark, output.over(folder))
        assert to_multiset(report.drop("pct")) == to_multiset(
            [("negative", 1), ("positive", 1)]
        )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (jobs.review_preview, 2),
        (jobs.extract_insights_traced, 2),
        (jobs.sql_model_query, 1),
        (jobs.stream_insights, 2),
        (jobs.insights_table_lifecycle, 4),
    ],
)
def test_ingested_at_column_is_optional(spark, odd_tables, tmp_path, job, rows):
    folder = write_tables(tmp_path, review_insights=[], **prompt_logs(odd_tables))
    spark.sql(
        """SELECT new_id, 1 AS franchiseID, DATE'2025-01-01' AS review_date, review
           FROM VALUES (1L, 'stale'), (2L, 'fresh') AS feed(new_id, review)"""
    ).write.parquet(f"{folder}/reviews.parquet")
    assert len(job(spark, folder).collect()) == rows
