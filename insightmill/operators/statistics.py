"""Significance tests, confidence intervals and rankings for comparing prompt versions."""

import json
from collections import deque
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.operators.relational import aggregate, count_by
from insightmill.sources.scratch import materialize

# The 95th percentile of the chi-squared distribution with one degree of freedom.
CHI2_AT_95_PERCENT = 3.841459

_MOST_SOLVER_STEPS = 500
_ANDERSON_HISTORY_SIZE = 16
_TOLERANCE = 1e-12


def mcnemar_test(
    counts: DataFrame, critical_value: float = CHI2_AT_95_PERCENT
) -> DataFrame:
    """Add McNemar's uncorrected `chi2` and a `significant` flag to improved and regressed counts."""
    chi2 = F.expr("try_divide(pow(improved - regressed, 2), improved + regressed)")
    return counts.withColumns(
        {"chi2": chi2, "significant": F.coalesce(chi2 > critical_value, F.lit(False))}
    )


def bootstrap_gain(
    counts: DataFrame, num_resamples: int = 10_000, confidence_level: float = 0.95
) -> DataFrame:
    """Add `ci_low` and `ci_high`, a percentile bootstrap interval of the gain, to paired counts.

    Each paired difference is 1, -1 or 0, so resampling reduces to a multinomial draw over the three
    counts and never replicates rows. The random generator is seeded from the counts.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    @F.pandas_udf("ci_low double, ci_high double")
    def compute_interval(
        pairs: pd.Series, improved: pd.Series, regressed: pd.Series
    ) -> pd.DataFrame:
        bounds = []
        for total, n_improved, n_regressed in zip(pairs, improved, regressed):
            probs = (
                np.array([n_improved, n_regressed, total - n_improved - n_regressed])
                / total
            )
            draws = np.random.default_rng([total, n_improved, n_regressed]).multinomial(
                total, probs, num_resamples
            )
            bounds.append(np.quantile((draws[:, 0] - draws[:, 1]) / total, quantiles))
        return pd.DataFrame(bounds, columns=["ci_low", "ci_high"])

    with_ci = counts.where("pairs > 0").withColumn(
        "ci", compute_interval("pairs", "improved", "regressed")
    )
    return with_ci.select(*counts.columns, "ci.*")


def head_to_head(results: DataFrame) -> DataFrame:
    """Count the examples that each version (`winner`) passed and another (`loser`) failed.

    `results` has one row of `passed` per example_id and prompt_version. Examples with identical
    outcomes across all versions are pre-aggregated, so version pairs are generated once per outcome
    pattern rather than once per example.
    """
    outcomes = aggregate(
        results,
        ["example_id"],
        "array_sort(collect_list(prompt_version) FILTER (WHERE passed)) AS winners",
        "array_sort(collect_list(prompt_version) FILTER (WHERE NOT passed)) AS losers",
    )
    comparisons = (
        count_by(outcomes, "winners", "losers")
        .selectExpr("explode(winners) AS winner", "losers", "cnt")
        .selectExpr("winner", "explode(losers) AS loser", "cnt")
    )
    return aggregate(comparisons, ["winner", "loser"], "sum(cnt) AS wins")


def fit_bradley_terry(
    versions: DataFrame, comparisons: DataFrame, prior_wins: float = 0.5
) -> DataFrame:
    """Fit Bradley-Terry strengths, summing to 1, for `versions` from the output of `head_to_head`.

    Each version gets `prior_wins` against every other, so one with no wins or no losses still has a
    finite strength. Comparisons stay distributed: each solver iteration sends one value per version
    to the executors and collects two. Raises `ArithmeticError` if the solver does not converge.
    """
    spark = versions.sparkSession
    versions_pdf = (
        versions.distinct().toDF("prompt_version").orderBy("prompt_version").toPandas()
    )
    version_index = spark.createDataFrame(
        versions_pdf.reset_index(), "place int, prompt_version int"
    )
    directed_pairs = comparisons.selectExpr(
        "stack(2, winner, loser, wins, 0L, loser, winner, 0L, wins) AS (own, other, wins, losses)"
    )
    indexed_pairs = directed_pairs.join(version_index.toDF("i", "own"), "own").join(
        version_index.toDF("j", "other"), "other"
    )
    directed_pairs = materialize(indexed_pairs, "meetings")

    def collect_totals(df: DataFrame, *agg_exprs: str) -> np.ndarray:
        sums = np.zeros((len(versions_pdf), len(agg_exprs)))
        for index, *values in aggregate(df, ["i"], *agg_exprs).collect():
            sums[index] = values
        return sums.T

    def compute_residual(log_strengths: np.ndarray) -> np.ndarray:
        """Return half of each version's log win/loss ratio, weighting outcomes by 1 - P(outcome)."""
        log_strengths_json = F.lit(json.dumps(log_strengths.tolist()))
        with_strengths = directed_pairs.withColumn(
            "s", F.from_json(log_strengths_json, "array<double>")
        )
        weighted_wins, weighted_losses = collect_totals(
            with_strengths,
            "sum(wins / (1 + exp(s[i] - s[j])))",
            "sum(losses / (1 + exp(s[j] - s[i])))",
        )
        for index, log_strength in enumerate(log_strengths):
            odds = np.exp(log_strength - np.delete(log_strengths, index))
            weighted_wins[index] += prior_wins * (1 / (1 + odds)).sum()
            weighted_losses[index] += prior_wins * (odds / (1 + odds)).sum()
        return np.log(weighted_wins / weighted_losses) / 2

    strength = np.exp(_solve_fixed_point(compute_residual, len(versions_pdf)))
    wins, losses = collect_totals(directed_pairs, "sum(wins)", "sum(losses)").astype(
        np.int64
    )
    ranking = versions_pdf.assign(
        wins=wins, losses=losses, strength=strength / strength.sum()
    )
    schema = "prompt_version int, wins bigint, losses bigint, strength double"
    return spark.createDataFrame(ranking, schema)


def _solve_fixed_point(
    residual_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Find the zero-mean vector whose centered residual is zero, using Anderson acceleration."""
    estimate = np.zeros(size)
    if size < 2:
        return estimate
    history = deque(maxlen=min(size, _ANDERSON_HISTORY_SIZE))
    for _ in range(_MOST_SOLVER_STEPS):
        residual = residual_fn(estimate)
        residual -= residual.mean()
        if np.abs(residual).max() < _TOLERANCE:
            return estimate
        history.append((estimate + residual, residual))
        iterate_diffs, residual_diffs = np.diff(history, axis=0).transpose(1, 2, 0)
        correction = (
            iterate_diffs @ np.linalg.lstsq(residual_diffs, residual, rcond=1e-10)[0]
        )
        estimate = estimate + residual - correction / max(1.0, np.abs(correction).max())
    raise ArithmeticError(f"the strengths did not settle in {_MOST_SOLVER_STEPS} steps")
