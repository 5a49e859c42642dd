"""Jobs that compare stored runs: pass rates, per-request changes, significance and promotion."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.operators import comparison, statistics
from insightmill.operators.joins import fan_out, join_dimension
from insightmill.operators.relational import aggregate
from insightmill.operators.verdicts import pass_rates_by_run, get_latest_verdicts
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION, SENTIMENT_JUDGE


class _EvaluationHistory(NamedTuple):
    outputs: DataFrame
    verdicts: DataFrame
    runs: DataFrame
    judges: DataFrame


def run_pass_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the pass rate for every run and judge to track prompt quality over time.

    A judge with no scored outputs in a run has a rate of 0. Use `n_scored` to identify these cases.
    """
    history = _read_history(spark, source)
    runs = history.runs.select("run_id", "run_name", "prompt_version")
    rates = pass_rates_by_run(history.verdicts, history.outputs)
    run_judge_pairs = fan_out(runs, history.judges.select("judge"))
    return run_judge_pairs.join(rates, ["run_id", "judge"], "left").fillna(0)


def compare_pass_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each candidate run's pass rate with its baseline's, per judge."""
    return _compare_runs(_read_history(spark, source))


def pair_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Join each candidate run to its baseline by request and report which verdicts changed."""
    return comparison.pair_runs(*_read_history(spark, source))


def promote_prompt(
    spark: SparkSession,
    source: Source,
    *,
    prompt_name: str = INSIGHT_PROMPT,
    min_gain: float = 0.0,
    output: Warehouse | None = None,
) -> DataFrame:
    """Decide from stored verdicts whether to promote each candidate version to production.

    Overwrites `promotion_decisions` and `proposed_assignments`. Aliases are not updated: pass
    approved proposals to `PromptRegistry.set_aliases` after manual review.
    """
    output = output or Warehouse.scratch(spark)
    history = _read_history(spark, source)
    baselines = history.runs.selectExpr(
        "run_id AS baseline_run_id", "prompt_version AS base_version"
    )
    candidates = history.runs.join(baselines, "baseline_run_id").selectExpr(
        "run_id", "base_version", "prompt_version AS candidate_version"
    )
    rate_comparisons = candidates.join(_compare_runs(history), "run_id", "left")
    decisions = output.table("promotion_decisions").replace(
        comparison.decide_promotion(rate_comparisons, ["run_id"], min_gain)
    )
    proposals = decisions.filter("decision = 'promote'").select(
        "run_id",
        F.lit(prompt_name).alias("prompt_name"),
        F.lit(PRODUCTION).alias("alias_name"),
        F.col("candidate_version").alias("prompt_version"),
    )
    output.table("proposed_assignments").replace(proposals)
    return decisions


def paired_significance(spark: SparkSession, source: Source) -> DataFrame:
    """Run McNemar's test on the examples shared by each candidate and its baseline."""
    return statistics.mcnemar_test(
        comparison.paired_counts(*_read_history(spark, source))
    )


def bootstrap_pass_rate_gain(
    spark: SparkSession, source: Source, *, resamples: int = 10_000
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each candidate's pass rate gain."""
    counts = comparison.paired_counts(*_read_history(spark, source))
    return statistics.bootstrap_gain(counts, resamples).drop("improved", "regressed")


def prompt_strength_ranking(
    spark: SparkSession, source: Source, *, judge: str = SENTIMENT_JUDGE
) -> DataFrame:
    """Rank prompt versions with a Bradley-Terry model, since runs cover different examples."""
    runs = read_table(spark, source, "eval_runs", "run_id", "prompt_version")
    outputs = read_table(
        spark, source, "eval_outputs", "output_id", "run_id", "example_id"
    )
    verdicts = read_table(spark, source, "verdicts").filter(F.col("judge") == judge)
    latest_outputs = aggregate(
        join_dimension(outputs, runs, ["run_id"], spread_by=["output_id"]),
        ["prompt_version", "example_id"],
        "max(output_id) AS output_id",
    )
    pairwise = statistics.head_to_head(
        latest_outputs.join(get_latest_verdicts(verdicts), "output_id")
    )
    return statistics.fit_bradley_terry(runs.select("prompt_version"), pairwise)


def _read_history(spark: SparkSession, source: Source) -> _EvaluationHistory:
    tables = ("eval_outputs", "verdicts", "eval_runs", "judges")
    return _EvaluationHistory(*(read_table(spark, source, table) for table in tables))


def _compare_runs(history: _EvaluationHistory) -> DataFrame:
    rates = pass_rates_by_run(history.verdicts, history.outputs)
    return comparison.compare_pass_rates(rates, history.runs, history.judges)
