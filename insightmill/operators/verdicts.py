"""Compute pass rates from verdicts. `passed` is true, false, or null for an unscored row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.functions.ratios import safe_divide
from insightmill.operators.relational import aggregate, latest_per_key
from insightmill.vocabulary import PASS


def with_passed(verdicts: DataFrame) -> DataFrame:
    """Add `passed`. Any non-null verdict other than exactly "pass" counts as a failure."""
    return verdicts.withColumn("passed", F.col("verdict") == PASS)


def filter_scored_verdicts(verdicts: DataFrame) -> DataFrame:
    """Keep the rows that were scored."""
    return verdicts.filter("passed IS NOT NULL")


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict per output and judge, even if it is null, with `passed` added."""
    outcomes = with_passed(
        verdicts.select("output_id", "judge", "verdict_id", "verdict")
    )
    return latest_per_key(outcomes, ["output_id", "judge"], ["verdict_id"])


def pass_rate(verdicts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return n_total, n_scored, n_passed and pass_rate per group. The rate excludes unscored rows."""
    counts = aggregate(
        verdicts,
        group_cols,
        "count(*) AS n_total",
        "count(passed) AS n_scored",
        "count_if(passed) AS n_passed",
    )
    return with_pass_rate(counts)


def with_pass_rate(counts: DataFrame) -> DataFrame:
    """Add `pass_rate` to counts of passed and scored rows; it is 0 if nothing was scored."""
    return counts.withColumn("pass_rate", safe_divide("n_passed", "n_scored"))


def pass_rates_by_run(verdicts: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the `pass_rate` of the latest verdicts per run and judge."""
    runs = outputs.select("output_id", "run_id")
    return pass_rate(
        get_latest_verdicts(verdicts).join(runs, "output_id"), ["run_id", "judge"]
    )
