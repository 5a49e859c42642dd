from datetime import date

import pytest

from insightmill import jobs
from insightmill.models import ChatReply, dry_run
from insightmill.models.dry_run import EXTRACTOR
from insightmill.registry import PromptRegistry
from insightmill.sources import Inputs, Warehouse, read_table
from tests.odd_tables import START, reply
from tests.support import to_multiset, query_duckdb, write_tables

PROMPT_NAME = "insight_extractor"


@pytest.fixture
def shop(tmp_path):
    """Return a factory for synthetic tables whose third-day replies are invalid JSON by default."""

    def write_inputs(staged_template, third_day_reply="Sorry, no JSON today."):
        review_dates = [(index, date(2025, 1, 1 + index // 10)) for index in range(30)]
        return write_tables(
            tmp_path / "tables",
            reviews=[(index, 1, day, "fresh", START) for index, day in review_dates],
            review_insights=[
                (
                    index,
                    1,
                    day,
                    "fresh",
                    third_day_reply if day.day == 3 else reply(),
                    1,
                    START,
                )
                for index, day in review_dates
            ],
            golden_reviews=[
                (1, "fresh", "positive", ["product_quality"]),
                (2, "rude", "negative", ["product_quality"]),
            ],
            prompt_log=[
                (1, PROMPT_NAME, "Review:\n{{review}}", "", START),
                (2, PROMPT_NAME, staged_template, "", START),
            ],
            alias_log=[
                (1, PROMPT_NAME, "production", 1, START),
                (2, PROMPT_NAME, "staging", 2, START),
            ],
            few_shot_examples=[
                (shot, PROMPT_NAME, shot, "in", "out") for shot in (1, 2, 3)
            ],
        )

    return write_inputs


def test_release_gate_promotes_better_version_once(spark, shop, output):
    folder = shop("# Example\n{{review}}")
    first_run = jobs.release_gate(
        spark, folder, model=EXTRACTOR, output=output
    ).collect()
    second_run = jobs.release_gate(
        spark, folder, model=EXTRACTOR, output=output
    ).collect()
    assert {(row.promoted, row.version_after) for row in first_run} == {(True, 2)}
    assert {(row.promoted, row.version_after) for row in second_run} == {(False, 2)}
    alias_log_df = (
        output.table("alias_log").read().select("seq", "alias_name", "prompt_version")
    )
    assert to_multiset(alias_log_df) == to_multiset(
        [(1, "production", 1), (2, "staging", 2), (3, "production", 2)]
    )
    assert output.table("evaluation_pass_rates").read().count() == 2 * 2 * 3


def test_release_gate_does_not_promote_worse_version(spark, shop, output):
    folder = shop("x" * 2500 + "{{review}}")
    rows = jobs.release_gate(spark, folder, model=EXTRACTOR, output=output).collect()
    assert {(row.promoted, row.version_after) for row in rows} == {(False, 1)}
    assert not output.table("alias_log").exists()


def test_model_judged_comparison_calls_each_model_once_per_case(
    spark, odd_dir, recorder
):
    models = {
        "model": recorder.model(name="a"),
        "judge_model": recorder.model(dry_run.judge, name="b"),
    }
    rows = jobs.model_judged_comparison(spark, odd_dir, **models).collect()
    called_models = [request["model"] for request in recorder.take()]
    assert [(called_models.count("a"),)] == query_duckdb(
        odd_dir, "SELECT 2 * count(review) FROM golden_reviews"
    )
    assert called_models.count("b") == sum(
        row.production_scored + row.staging_scored for row in rows
    )


def test_end_to_end_loop_populates_new_schema_and_report_is_reproducible(
    spark, odd_dir, tmp_path, recorder
):
    output = Warehouse(spark, str(tmp_path), schema="whole_loop")
    report = to_multiset(
        jobs.review_loop_end_to_end(
            spark, odd_dir, model=recorder.model(), output=output
        )
    )
    call_count_sql = "SELECT count(review) + (SELECT 2 * count(review) FROM golden_reviews) FROM reviews"
    assert [(len(recorder.take()),)] == query_duckdb(odd_dir, call_count_sql)
    rerun_report = jobs.review_loop_end_to_end(
        spark, odd_dir, model=EXTRACTOR, output=output
    )
    assert to_multiset(rerun_report) == report
    tables = spark.catalog.listTables("whole_loop")
    assert {table.name for table in tables if not table.isTemporary} == {
        "prompt_versions",
        "prompt_aliases",
        "eval_runs",
        "eval_outputs",
        "verdicts",
        "trace_spans",
        "review_insights",
        "sentiment_shares",
        "topic_counts",
    }
    total_df = spark.sql("SELECT sum(cnt) FROM whole_loop.sentiment_shares")
    assert to_multiset(total_df) == to_multiset(
        query_duckdb(odd_dir, "SELECT count(*) FROM reviews")
    )


def test_improvement_loop_revises_until_quality_recovers(spark, shop, output, recorder):
    def extract_if_two_examples(request):
        return (
            dry_run.extract(request)
            if "# Example 2" in request.prompt
            else ChatReply(["Hmm."])
        )

    def run_loop():
        model = recorder.model(extract_if_two_examples)
        steps = jobs.prompt_improvement_loop(spark, folder, model=model, output=output)
        columns = ("candidate_version", "decision", "production_version", "open_alerts")
        return [tuple(row) for row in steps.orderBy("step").select(*columns).collect()]

    folder = shop("Please.\nReview:\n{{review}}")
    assert run_loop() == [
        (None, "degraded", 1, 1),
        (None, "control", 1, 1),
        (2, "keep", 1, 1),
        (3, "keep", 1, 1),
        (4, "promote", 4, 0),
        (None, "recovered", 4, 0),
    ]
    assert (
        PromptRegistry(spark, folder, output)
        .load_alias(PROMPT_NAME, "production")
        .version
        == 4
    )
    assert to_multiset(
        output.table("review_insights").read().select("prompt_version")
    ) == to_multiset([(4,)] * 30)
    last_step = (
        output.table("improvement_steps")
        .read()
        .filter("decision = 'recovered'")
        .first()
    )
    assert last_step.action == "stop, better than the control"
    assert run_loop() == [(None, "healthy", 4, 0)]


def test_improvement_loop_does_not_report_recovery_when_prompt_fails_on_all_days(
    spark, shop, recorder
):
    def extract_one_golden_text_only(request):
        return (
            dry_run.extract(request)
            if "rude" in request.prompt
            else ChatReply(["Hmm."])
        )

    model = recorder.model(extract_one_golden_text_only)
    folder = shop("# Example\n{{review}}")
    steps = (
        jobs.prompt_improvement_loop(spark, folder, model=model)
        .orderBy("step")
        .collect()
    )
    decisions = ["degraded", "control", "promote", "keep", "keep", "keep", "exhausted"]
    assert [(row.decision, row.open_alerts) for row in steps] == [
        (name, 1) for name in decisions
    ]


def test_improvement_loop_redeploys_current_prompt_when_control_clears_alerts(
    spark, shop
):
    folder = shop("Review:\n{{review}}")
    empty_examples_df = read_table(spark, folder, "few_shot_examples").limit(0)
    steps = jobs.prompt_improvement_loop(
        spark, Inputs(folder, {"few_shot_examples": empty_examples_df})
    )
    assert {row.production_version for row in steps.collect()} == {1}
    assert to_multiset(
        steps.select("decision", "open_alerts", "control_alerts")
    ) == to_multiset(
        [
            ("degraded", 1, None),
            ("control", 1, 0),
            ("redeploy", 0, 0),
            ("recovered", 0, 0),
        ]
    )


def test_all_alerts_stay_open_for_days_without_rows(spark, odd_dir):
    empty_tables = ("reviews", "few_shot_examples")
    source = Inputs(
        odd_dir,
        {name: read_table(spark, odd_dir, name).limit(0) for name in empty_tables},
    )
    num_alerts = jobs.detect_degradation(spark, odd_dir).filter("degraded").count()
    steps = jobs.prompt_improvement_loop(spark, source).orderBy("step").collect()
    assert num_alerts and {row.open_alerts for row in steps} == {num_alerts}
    assert (steps[-1].decision, steps[-1].control_alerts) == ("exhausted", num_alerts)


def test_lifecycle_switches_alias_and_writes_final_stage_reports(spark, shop, output):
    folder = shop("stale {{review}}")
    new_review = (99, 1, None, "new", START)
    nulled_review = (0, 1, None, None, START.replace(year=2026))
    write_tables(folder, reviews=[new_review, nulled_review])
    stages = jobs.insights_table_lifecycle(
        spark, folder, model=EXTRACTOR, output=output
    )
    assert to_multiset(stages) == to_multiset(
        [
            ("daily", 20, 0, 1, 10),
            ("retry", 30, 0, 1, 0),
            ("switch", 0, 31, 0, 0),
            ("deploy", 0, 30, 0, 1),
        ]
    )
    assert (
        PromptRegistry(spark, folder, output)
        .load_alias(PROMPT_NAME, "production")
        .version
        == 2
    )
    assert to_multiset(output.table("topic_counts").read()) == to_multiset(
        [("product_quality", 30)]
    )


def test_judge_model_replaces_rule_based_judges(spark, odd_dir, output, recorder):
    judge_model = recorder.model(dry_run.judge, name="judge")
    models = {"model": EXTRACTOR, "judge_model": judge_model}
    jobs.review_loop_end_to_end(spark, odd_dir, output=output, **models)
    assert to_multiset(
        output.table("verdicts").read().select("model_name").distinct()
    ) == to_multiset([("judge",)])
    assert {tuple(request["allowed"]) for request in recorder.take()} == {
        ("pass", "fail")
    }


def test_improvement_loop_makes_no_model_calls_when_healthy(spark, shop, recorder):
    steps = jobs.prompt_improvement_loop(
        spark, shop("{{review}}", reply()), model=recorder.model()
    )
    assert [row.decision for row in steps.collect()] == ["healthy"]
    assert not recorder.take()
