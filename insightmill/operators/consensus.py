"""Consensus verdicts from multiple judge models, each weighted by its agreement with the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.operators.joins import salted_join
from insightmill.operators.relational import aggregate, latest_per_key
from insightmill.operators.verdicts import with_passed
from insightmill.sources.scratch import materialize
from insightmill.vocabulary import FAIL, PASS


def build_ballots(verdicts: DataFrame) -> DataFrame:
    """Collect each model's latest pass/fail vote into a `ballot` array per output and judge."""
    valid_verdicts = with_passed(verdicts.filter(F.col("verdict").isin(PASS, FAIL)))
    key = ["output_id", "judge", "model_name"]
    votes = latest_per_key(
        valid_verdicts.select(*key, "verdict_id", "passed"), key, ["verdict_id"]
    )
    return aggregate(
        votes, key[:2], "sort_array(collect_list((model_name, passed))) AS ballot"
    )


def estimate_accuracies(
    ballot_counts: DataFrame, iterations: int = 10, initial_accuracy: float = 0.8
) -> DataFrame:
    """Estimate the `accuracy` of each `model_name` by expectation-maximisation.

    Items with the same ballot are equivalent, so iterations run on `ballot_counts`, the `cnt` of
    each distinct `ballot`. A model that is always the only voter keeps `initial_accuracy`.
    """
    models = ballot_counts.selectExpr(
        "explode(ballot.model_name) AS model_name"
    ).distinct()
    accuracies = models.withColumn("accuracy", F.lit(initial_accuracy))
    agreement = (
        "(1 + sum(contested * if(passed, p_pass, 1 - p_pass))) / (2 + sum(contested))"
    )
    for _ in range(iterations):
        votes = with_pass_probability(ballot_counts, accuracies).selectExpr(
            "inline(ballot)", "p_pass", "if(size(ballot) > 1, cnt, NULL) AS contested"
        )
        accuracy_expr = f"coalesce({agreement}, {initial_accuracy}D) AS accuracy"
        accuracies = materialize(
            aggregate(votes, ["model_name"], accuracy_expr), "accuracies"
        )
    return accuracies


def with_pass_probability(ballot_counts: DataFrame, accuracies: DataFrame) -> DataFrame:
    """Add `p_pass`, the posterior probability of a pass given the `ballot`, from log-odds."""
    votes = salted_join(
        ballot_counts.selectExpr("*", "inline(ballot)"),
        accuracies,
        ["model_name"],
        ["ballot"],
        "inner",
    )
    log_odds = "sum(if(passed, 1, -1) * ln(accuracy / (1 - accuracy)))"
    return aggregate(votes, ["ballot", "cnt"], f"1 / (1 + exp(-{log_odds})) AS p_pass")
