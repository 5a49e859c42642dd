"""Tests for distributing predictions to the tasks that call the judge model, on synthetic data."""

import pytest

from insightmill import jobs
from insightmill.models import dry_run
from insightmill.operators import inference
from insightmill.sources.schemas import COLUMNS
from tests.support import (
    SimulatedCrash,
    to_multiset,
    peak_concurrency,
    stop_after_waves,
    write_tables,
)

OUTPUT_COLUMNS = ("output_id", "run_id", "example_id", "review", "reply")
JUDGES = [("reply", "{{ outputs }}"), ("labels", "{{ inputs }} {{ expectations }}")]


@pytest.fixture
def tables(tmp_path):
    def write_inputs(outputs, judges=JUDGES):
        golden_rows = [(1, "text", "positive", ["price", None])]
        records = (dict(zip(OUTPUT_COLUMNS, output)) for output in outputs)
        rows = [tuple(map(record.get, COLUMNS["eval_outputs"])) for record in records]
        return write_tables(
            tmp_path, eval_outputs=rows, judges=judges, golden_reviews=golden_rows
        )

    return write_inputs


def generate_outputs(count):
    return [(n, 1, 1, f"review {n}", f"reply {n}") for n in range(count)]


@pytest.mark.parametrize(("rows_per_wave", "expected"), [(None, [10]), (9, [4, 4, 2])])
def test_predictions_are_shuffled_once_for_all_judges(
    spark, tables, recorder, monkeypatch, rows_per_wave, expected
):
    shuffled_dfs = []
    original_spread = inference.spread_calls
    monkeypatch.setattr(
        inference,
        "spread_calls",
        lambda df, model: shuffled_dfs.append(df) or original_spread(df, model),
    )
    model = recorder.model(dry_run.judge, max_in_flight=2, rows_per_wave=rows_per_wave)
    assert (
        jobs.model_judge(spark, tables(generate_outputs(10)), judge_model=model).count()
        == 20
    )
    assert [df.count() for df in shuffled_dfs] == expected
    assert len(recorder.take()) == 20


def test_interrupted_run_resumes_after_adding_judge(
    spark, tables, output, recorder, monkeypatch
):
    folder = tables(generate_outputs(10))
    model = recorder.model(dry_run.judge, max_in_flight=2, rows_per_wave=12)
    with pytest.raises(SimulatedCrash), stop_after_waves(monkeypatch, 1):
        jobs.model_judge(spark, folder, judge_model=model, output=output)
    assert len(recorder.take()) == 12
    write_tables(folder, judges=[("added", "added {{ outputs }}")])
    assert (
        jobs.model_judge(spark, folder, judge_model=model, output=output).count() == 30
    )
    assert len(recorder.take()) == 18


def test_judges_too_large_to_inline_respect_concurrency_limit(spark, tables, recorder):
    folder = tables(
        generate_outputs(10), [*JUDGES, ("long", "{{ outputs }}" + "." * 40_000)]
    )
    model = recorder.model(dry_run.judge, delay=0.02, max_in_flight=1)
    assert jobs.model_judge(spark, folder, judge_model=model).count() == 30
    assert peak_concurrency(recorder.take()) == 1


def test_all_judges_are_applied_to_null_empty_and_duplicate_outputs(spark, tables):
    outputs = [
        *[(1, 1, 1, None, "")] * 2,
        (None, 1, None, "", "positive"),
        (2, 1, 9, "text", None),
    ]
    assert to_multiset(
        jobs.model_judge(spark, tables(outputs, [*JUDGES, (None, None)]))
    ) == to_multiset(
        [
            *[(1, "reply", "pass", None), (1, "labels", "fail", None)] * 2,
            *[(None, "reply", "fail", None), (None, "labels", "pass", None)],
            *[(output_id, None, None, "call_failed") for output_id in (1, 1, None)],
            *[(2, judge, None, "no_output") for judge in ("reply", "labels", None)],
        ]
    )


def test_returns_no_verdicts_without_judges(spark, tables):
    assert jobs.model_judge(spark, tables(generate_outputs(2), judges=[])).isEmpty()
