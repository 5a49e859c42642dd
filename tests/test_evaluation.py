import json
from functools import partial

import pytest

from insightmill import jobs, starter
from insightmill.models import ChatReply, ModelError, dry_run
from insightmill.models.dry_run import EXTRACTOR
from insightmill.operators.comparison import decide_promotion
from insightmill.operators.evaluation import (
    build_eval_records,
    evaluate,
    validate_golden_dataset,
    predict,
)
from insightmill.operators.judges import ModelJudge, RuleJudge, schema_compliance
from insightmill.operators.prompts import Prompt
from insightmill.operators.verdicts import pass_rate
from insightmill.operators.wide_results import verdict_columns
from tests.support import to_multiset, query_duckdb, peak_concurrency, write_tables


def test_eval_runs_persist_replies_verdicts_and_joinable_traces(
    spark, odd_dir, output, recorder
):
    verdicts = jobs.evaluate_prompt_versions(
        spark, odd_dir, model=recorder.model(), output=output
    )
    [(example_count, text_count)] = query_duckdb(
        odd_dir, "SELECT count(*), count(review) FROM golden_reviews"
    )
    assert (
        verdicts.count() == output.table("verdicts").read().count() == 6 * example_count
    )
    assert output.table("eval_outputs").read().count() == 2 * example_count
    assert [request["temperature"] for request in recorder.take()] == [0] * (
        2 * text_count
    )
    root_spans = (
        output.table("trace_spans").read().filter("parent_span_id IS NULL").collect()
    )
    golden = query_duckdb(
        odd_dir, "SELECT review FROM golden_reviews WHERE review IS NOT NULL"
    )
    assert to_multiset(
        (json.loads(span.request)["review"],) for span in root_spans
    ) == to_multiset(golden * 2)


def test_new_runs_work_with_comparison_jobs(spark, odd_dir, output):
    gate_result = jobs.release_gate(spark, odd_dir, model=EXTRACTOR, output=output)
    judges = starter.model_judges(dry_run.JUDGE)
    jobs.evaluate_prompt_versions(
        spark, odd_dir, model=EXTRACTOR, judges=judges, output=output
    )
    history = output.over(odd_dir)
    rates = jobs.compare_pass_rates(spark, history).filter("base_scored > 0")
    assert to_multiset(rates.select("baseline_run_id", "run_id")) == to_multiset(
        [(1, 2), (3, 4)] * 3
    )
    first_rates = rates.filter("run_id = 2").select(
        "judge", "base_rate", "candidate_rate"
    )
    assert to_multiset(first_rates) == to_multiset(
        gate_result.select("judge", "production_rate", "staging_rate")
    )
    pairs = jobs.pair_runs(spark, history).filter("outcome != 'unpaired'")
    assert [(pairs.count(),)] == query_duckdb(
        odd_dir, "SELECT 2 * count(*) FROM golden_reviews, judges"
    )
    for table, column in (("eval_outputs", "output_id"), ("verdicts", "verdict_id")):
        ids = (
            output.table(table)
            .read()
            .orderBy(column)
            .selectExpr(column, "run_id > 2")
            .collect()
        )
        assert len({row[0] for row in ids}) == len(ids)
        assert [row[1] for row in ids] == sorted(row[1] for row in ids)


def test_rule_and_model_judges_score_the_same_predictions(spark, recorder):
    # Synthetic test examples.
    labelled = spark.createDataFrame(
        [
            (1, "fresh", "positive", []),
            (2, "stale", "neutral", []),
            (3, "odd", None, []),
            (4, None, None, []),
        ],
        "example_id int, review string, expected_sentiment string, expected_topics array<string>",
    )

    def grade(request):
        if "odd" in request.prompt:
            raise ModelError("timeout")
        return ChatReply(["high" if "fresh" in request.prompt else "pass"])

    judges = [
        RuleJudge(
            "upbeat", lambda insight, expected: insight["sentiment"] == "positive"
        ),
        ModelJudge(
            "graded",
            "Grade {{inputs}}",
            recorder.model(grade),
            verdicts=("high", "low"),
        ),
    ]
    predictor = partial(
        predict, runs={"run": Prompt("p", 1, "{{review}}")}, model=dry_run.EXTRACTOR
    )
    records = build_eval_records(validate_golden_dataset(labelled))
    verdicts = evaluate(records, predictor, judges, key=["example_id"]).verdicts
    assert to_multiset(verdicts.drop("model_name")) == to_multiset(
        [
            (1, "upbeat", "pass", None),
            (2, "upbeat", "fail", None),
            (3, "upbeat", "fail", None),
            (4, "upbeat", None, "no_output"),
            (1, "graded", "high", None),
            (2, "graded", None, "bad_verdict"),
            (3, "graded", None, "call_failed"),
            (4, "graded", None, "no_output"),
        ]
    )


def test_duplicate_judge_names_raise_before_model_calls(spark, odd_dir, recorder):
    judges = [schema_compliance()] * 2
    with pytest.raises(ValueError, match="name of its own"):
        jobs.evaluate_prompt_versions(
            spark, odd_dir, model=recorder.model(), judges=judges
        )
    assert not recorder.take()


def test_model_judge_calls_once_per_output_and_judge_within_concurrency_limit(
    spark, odd_dir, recorder
):
    model = recorder.model(dry_run.judge, delay=0.001, max_in_flight=2)
    result = jobs.model_judge(spark, odd_dir, judge_model=model)
    assert result.count() == len(result.collect())
    requests = recorder.take()
    assert [(len(requests),)] == query_duckdb(
        odd_dir, "SELECT count(reply) FROM eval_outputs, judges"
    )
    assert peak_concurrency(requests) <= 2


def test_topic_judge_uses_review_text_and_can_override_rule_verdict(
    spark, odd_dir, recorder
):
    model = recorder.model(
        lambda request: ChatReply(["pass" if "fresh" in request.prompt else "fail"])
    )
    result = jobs.topics_relevance_by_model(spark, odd_dir, judge_model=model)
    expected = """SELECT output_id, CASE WHEN reply IS NOT NULL
                                         THEN if(contains(review, 'fresh'), 'pass', 'fail') END
                  FROM eval_outputs"""
    assert to_multiset(result.select("output_id", "verdict")) == to_multiset(
        query_duckdb(odd_dir, expected)
    )
    rule_verdicts = jobs.topics_relevance(spark, odd_dir).select("output_id", "verdict")
    assert to_multiset(result.select("output_id", "rule_verdict")) == to_multiset(
        rule_verdicts
    )
    for row in result.filter("verdict IS NOT NULL").collect():
        assert row.overrules == (row.verdict != row.rule_verdict)


def test_max_extra_allows_extra_topics(spark, odd_dir):
    result = jobs.topics_relevance(spark, odd_dir, max_extra=1).filter(
        "matched = 1 AND extra = 1"
    )
    assert {row.verdict for row in result.collect()} == {"pass"}


def test_wide_results_use_first_matching_column_per_judge(spark, caplog):
    wide_results = spark.sql(
        """SELECT * FROM VALUES ('pass', true, string(NULL), 'pass', 'PASS'),
                                ('fail', false, NULL, 'pass', 'PASS'),
                                (NULL, false, NULL, 'pass', NULL)
           AS t(text, `flag/value`, `hollow/value`, `feedback/hollow`, `feedback/lo.ud`)"""
    )
    rates = pass_rate(
        verdict_columns(wide_results, ["text", "flag", "hollow", "lo.ud", "absent"]),
        ["judge"],
    )
    assert to_multiset(rates.select("judge", "n_scored", "pass_rate")) == to_multiset(
        [
            ("text", 2, 0.5),
            ("flag", 3, 1 / 3),
            ("hollow", 0, 0),
            ("lo.ud", 2, 0),
            ("absent", 0, 0),
        ]
    )
    assert "absent" in caplog.text and "flag/value" in caplog.text


def test_all_missing_judge_columns_are_reported(spark, odd_dir, output, caplog):
    rates = jobs.export_pass_rates(spark, odd_dir, output=output)
    warnings = output.table("missing_judge_columns").read()
    missing = rates.filter("source_column IS NULL").select("run_name", "judge")
    assert to_multiset(warnings.drop("columns")) == to_multiset(missing)
    columns_by_run = {row.run_name: row.columns for row in warnings.collect()}
    assert columns_by_run["only nulls"] == [
        "topics_relevance",
        "topics_relevance/value",
    ]
    assert columns_by_run["unreadable"] == []
    assert "has no column for judge" in caplog.text


def test_column_list_is_chunked_for_very_wide_runs(spark, tmp_path, output):
    exports = [(i, "wide", f'{{"c{i}": 1}}') for i in range(2500)]
    folder = write_tables(tmp_path / "tables", result_exports=exports)
    jobs.export_pass_rates(spark, folder, judges=["absent"], output=output)
    chunks = [
        row.columns for row in output.table("missing_judge_columns").read().collect()
    ]
    assert len(chunks) == 3
    assert sorted(sum(chunks, [])) == sorted(f"c{i}" for i in range(2500))


def test_missing_column_warnings_are_not_truncated(spark, tmp_path, caplog):
    exports = [(i, f"run {i}", "{}") for i in range(50)]
    jobs.export_pass_rates(spark, write_tables(tmp_path, result_exports=exports))
    assert caplog.text.count("has no column for judge") == 150


@pytest.mark.parametrize(
    ("candidate_version", "rates", "margins", "decision"),
    [
        (2, [(0.5, 0.6), (0.9, 0.9)], {}, "promote"),
        (1, [(0.5, 0.6), (0.9, 0.9)], {}, "same_version"),
        (2, [(0.5, 0.5), (0.9, 0.9)], {}, "keep"),
        (2, [(0.5, 0.9), (0.9, 0.89)], {}, "keep"),
        (2, [(0.5, 0.9), (0.9, 0.89)], {"max_loss": 0.02}, "promote"),
        (2, [(0.5, 0.6), (0.9, 0.9)], {"min_gain": 0.2}, "keep"),
        (2, [(0.5, 0.6), (0.0, 0.9)], {}, "unscored"),
    ],
)
def test_promotion_rule(spark, candidate_version, rates, margins, decision):
    comparison = spark.sql(
        f"""SELECT double(b) AS base_rate, double(c) AS candidate_rate, 1 AS base_version,
                   {candidate_version} AS candidate_version, ceil(b) AS base_scored,
                   1 AS candidate_scored
            FROM VALUES {", ".join(map(str, rates))} AS t(b, c)"""
    )
    assert decide_promotion(comparison, **margins).first().decision == decision


def test_promotion_is_proposed_without_updating_alias(spark, sample_dir, output):
    decisions = jobs.promote_prompt(spark, sample_dir, output=output).filter(
        "decision = 'promote'"
    )
    expected = decisions.selectExpr(
        "run_id", "'insight_extractor'", "'production'", "candidate_version"
    )
    assert (
        to_multiset(output.table("proposed_assignments").read())
        == to_multiset(expected)
        != to_multiset([])
    )
    assert not output.table("alias_log").exists()
