"""Comparison of candidate runs against their baselines, and promotion decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.functions.json_text import to_json_with_nulls
from insightmill.functions.text import text_digest
from insightmill.operators.joins import fan_out, join_dimension
from insightmill.operators.ordered import with_row_number
from insightmill.operators.relational import aggregate
from insightmill.operators.verdicts import get_latest_verdicts, filter_scored_verdicts
from insightmill.vocabulary import PASS


def compare_pass_rates(
    rates: DataFrame, runs: DataFrame, judges: DataFrame
) -> DataFrame:
    """Return candidate and baseline pass rates per judge, with zeros for an unscored side.

    `rates` has run_id, judge, n_scored and pass_rate, and `runs` has run_id and baseline_run_id.
    """
    run_judges = fan_out(_explode_comparison_sides(runs), judges.select("judge"))
    return aggregate(
        run_judges.join(rates, ["run_id", "judge"], "left"),
        [F.col("candidate_run_id").alias("run_id"), "judge"],
        "max(run_id) FILTER (WHERE is_base) AS baseline_run_id",
        "coalesce(max(n_scored) FILTER (WHERE is_base), 0) AS base_scored",
        "coalesce(max(n_scored) FILTER (WHERE NOT is_base), 0) AS candidate_scored",
        "coalesce(max(pass_rate) FILTER (WHERE is_base), 0) AS base_rate",
        "coalesce(max(pass_rate) FILTER (WHERE NOT is_base), 0) AS candidate_rate",
    )


def decide_promotion(
    comparison: DataFrame,
    by: Sequence[str] = (),
    min_gain: float = 0.0,
    max_loss: float = 0.0,
) -> DataFrame:
    """Count improvements and regressions across judges and decide on each candidate's promotion.

    `comparison` has a row per judge with both sides' version, scored count and rate. A judge counts
    as better if its rate rose by more than `min_gain`, and worse if it fell by more than `max_loss`.
    The decision is same_version, unscored (a judge has no scores on one side), promote (no judge
    is worse and at least one is better) or keep.
    """
    is_scored = F.expr("base_scored > 0 AND candidate_scored > 0")
    gain = F.expr("candidate_rate - base_rate")
    judge_counts = comparison.groupBy(*by, "base_version", "candidate_version").agg(
        F.count_if(is_scored & (gain > min_gain)).cast("int").alias("better"),
        F.count_if(is_scored & (gain < -max_loss)).cast("int").alias("worse"),
        F.count_if(~is_scored).alias("unscored"),
    )
    decision_expr = """
        CASE WHEN base_version = candidate_version THEN 'same_version'
             WHEN unscored > 0 THEN 'unscored'
             WHEN worse = 0 AND better > 0 THEN 'promote'
             ELSE 'keep' END"""
    return judge_counts.withColumn("decision", F.expr(decision_expr)).drop("unscored")


def pair_runs(
    outputs: DataFrame, verdicts: DataFrame, runs: DataFrame, judges: DataFrame
) -> DataFrame:
    """Pair candidate outputs with baseline outputs and classify the verdict change per judge.

    Outputs are matched on a hash of the input, not the prompt, which differs between versions.
    Duplicate inputs are paired by row number to avoid a many-to-many match.
    """
    request_hash = text_digest(to_json_with_nulls(F.struct("review"))).alias("request")
    requests = with_row_number(
        outputs.select("run_id", "example_id", "output_id", request_hash),
        key=["run_id", "request"],
        order=["example_id", "output_id"],
        output="occurrence",
    )
    pairs = aggregate(
        _join_comparison_sides(requests, runs),
        ["candidate_run_id", "request", "occurrence"],
        "max(output_id) FILTER (WHERE is_base) AS base_output_id",
        "max(output_id) FILTER (WHERE NOT is_base) AS candidate_output_id",
    )
    judged_pairs = fan_out(pairs, judges.select("judge"))
    latest_verdicts = get_latest_verdicts(verdicts).select(
        "output_id", "judge", "verdict"
    )
    for side in ("base", "candidate"):
        side_verdicts = latest_verdicts.toDF(
            f"{side}_output_id", "judge", f"{side}_verdict"
        )
        judged_pairs = judged_pairs.join(
            side_verdicts, [f"{side}_output_id", "judge"], "left"
        )
    return judged_pairs.selectExpr(
        "candidate_run_id AS run_id",
        "judge",
        "base_output_id",
        "candidate_output_id",
        "lower(hex(request)) AS request_hash",
        "base_verdict",
        "candidate_verdict",
        f"""CASE WHEN base_output_id IS NULL OR candidate_output_id IS NULL THEN 'unpaired'
                 WHEN base_verdict IS NULL OR candidate_verdict IS NULL THEN 'unscored'
                 WHEN (base_verdict = '{PASS}') = (candidate_verdict = '{PASS}') THEN 'same'
                 WHEN candidate_verdict = '{PASS}' THEN 'improved'
                 ELSE 'regressed' END AS outcome""",
    )


def paired_counts(
    outputs: DataFrame, verdicts: DataFrame, runs: DataFrame, judges: DataFrame
) -> DataFrame:
    """Count examples scored in both runs, improvements and regressions, per candidate and judge.

    Returns run_id, judge, pairs, improved, regressed and gain. If a run has multiple outputs for
    an example, only the latest is used.
    """
    latest_outputs = aggregate(
        outputs, ["run_id", "example_id"], "max(output_id) AS output_id"
    )
    scored_outputs = latest_outputs.join(
        filter_scored_verdicts(get_latest_verdicts(verdicts)), "output_id"
    )
    changes = aggregate(
        _join_comparison_sides(scored_outputs, runs),
        ["candidate_run_id", "judge", "example_id"],
        """max(int(passed)) FILTER (WHERE NOT is_base)
           - max(int(passed)) FILTER (WHERE is_base) AS change""",
    )
    counts = aggregate(
        changes,
        [F.col("candidate_run_id").alias("run_id"), "judge"],
        "count(change) AS pairs",
        "count_if(change > 0) AS improved",
        "count_if(change < 0) AS regressed",
    )
    candidates = runs.filter("baseline_run_id IS NOT NULL").select("run_id")
    return (
        fan_out(candidates, judges.select("judge"))
        .join(counts, ["run_id", "judge"], "left")
        .fillna(0)
        .withColumn("gain", F.expr("try_divide(improved - regressed, pairs)"))
    )


def _explode_comparison_sides(runs: DataFrame) -> DataFrame:
    """Return a baseline row and a candidate row per comparison. Candidates may share a baseline."""
    return runs.filter("baseline_run_id IS NOT NULL").selectExpr(
        "run_id AS candidate_run_id",
        "stack(2, baseline_run_id, true, run_id, false) AS (run_id, is_base)",
    )


def _join_comparison_sides(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each output to every comparison that includes its run."""
    return join_dimension(
        outputs, _explode_comparison_sides(runs), ["run_id"], spread_by=["output_id"]
    )
