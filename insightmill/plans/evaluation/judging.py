"""Jobs that score the stored outputs of previous runs and measure judge reliability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import first_schema_error
from insightmill.models import Model, dry_run
from insightmill.operators import judges
from insightmill.operators.consensus import (
    build_ballots,
    estimate_accuracies,
    with_pass_probability,
)
from insightmill.operators.evaluation import prepare_stored_predictions
from insightmill.operators.joins import join_dimension
from insightmill.operators.relational import aggregate, count_by
from insightmill.operators.replies import with_strict_insight
from insightmill.plans.model_jobs import model_job
from insightmill.sources import Source, Warehouse, materialize, read_table
from insightmill.vocabulary import FAIL, PASS, SENTIMENT_JUDGE, TOPICS_JUDGE


def read_predictions(
    spark: SparkSession, source: Source, how: str = "left"
) -> DataFrame:
    """Read stored outputs joined to their golden labels; `how="inner"` drops unmatched outputs."""
    columns = ("output_id", "run_id", "example_id", "review", "reply")
    outputs = read_table(spark, source, "eval_outputs", *columns)
    return prepare_stored_predictions(
        outputs, read_table(spark, source, "golden_reviews"), how
    )


def sentiment_correctness(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each stored output's sentiment exactly matches its label."""
    return with_strict_insight(read_predictions(spark, source)).select(
        "output_id",
        "run_id",
        F.col("parsed.sentiment").alias("predicted"),
        F.col("expectations.sentiment").alias("expected"),
        judges.sentiment_correctness().verdict().alias("verdict"),
    )


def schema_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each stored output against the required JSON schema and report its first error."""
    outputs = read_table(spark, source, "eval_outputs", "output_id", "run_id", "reply")
    return with_strict_insight(outputs).select(
        "output_id",
        "run_id",
        judges.schema_compliance().verdict().alias("verdict"),
        F.when(F.isnotnull("reply"), first_schema_error(F.col("parsed"))).alias(
            "reason"
        ),
    )


def topics_relevance(
    spark: SparkSession, source: Source, *, max_extra: int = 0
) -> DataFrame:
    """Check whether each output has at least one expected topic and at most `max_extra` others."""
    counts = judges.topic_overlap(F.col("parsed"), F.col("expectations"))
    matched, extra = (F.when(F.isnotnull("reply"), count) for count in counts)
    return with_strict_insight(read_predictions(spark, source)).select(
        "output_id",
        matched.alias("matched"),
        extra.alias("extra"),
        judges.topics_relevance(max_extra).verdict().alias("verdict"),
    )


@model_job(judge_model=dry_run.JUDGE)
def model_judge(
    spark: SparkSession,
    source: Source,
    *,
    judge_model: Model,
    output: Warehouse,
) -> DataFrame:
    """Score every stored output with `judge_model`, using each judge's instructions.

    Overwrites `model_verdicts`. Any response other than pass or fail is recorded as an error.
    """
    instructions = read_table(spark, source, "judges")
    predictions = read_predictions(spark, source)
    verdicts = judges.judge_with_model(
        predictions, instructions, judge_model, ["output_id"]
    )
    return output.table("model_verdicts").replace(verdicts)


@model_job(judge_model=dry_run.TOPICS_JUDGE)
def topics_relevance_by_model(
    spark: SparkSession,
    source: Source,
    *,
    judge_model: Model,
    output: Warehouse,
) -> DataFrame:
    """Use `judge_model` to check whether the predicted topics are relevant to each review.

    Labels rarely list every relevant topic, so the rule-based verdict is included for comparison,
    and `overrules` flags outputs where the two disagree. Overwrites `topic_verdicts`.
    """
    instructions = read_table(spark, source, "judges").filter(
        F.col("judge") == TOPICS_JUDGE
    )
    if instructions.isEmpty():
        raise LookupError(f"the judges table has no instructions for {TOPICS_JUDGE}")
    predictions = with_strict_insight(read_predictions(spark, source))
    rule_scored = predictions.withColumn(
        "rule_verdict", judges.topics_relevance().verdict()
    )
    key_cols = ["output_id", "run_id", "rule_verdict"]
    verdicts = judges.judge_with_model(
        rule_scored, instructions, judge_model, key_cols
    ).selectExpr(
        "output_id",
        "run_id",
        "verdict",
        "error_code",
        "rule_verdict",
        "verdict != rule_verdict AS overrules",
    )
    return output.table("topic_verdicts").replace(verdicts)


def judge_rule_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each judge model's agreement with the exact-match sentiment rule it was given."""
    verdicts = read_table(
        spark, source, "verdicts", "output_id", "judge", "model_name", "verdict"
    )
    votes = aggregate(
        verdicts.filter(
            (F.col("judge") == SENTIMENT_JUDGE) & F.col("verdict").isin(PASS, FAIL)
        ),
        ["output_id", "model_name"],
        f"count_if(verdict = '{PASS}') AS passes",
        f"count_if(verdict = '{FAIL}') AS fails",
    )
    predictions = read_predictions(spark, source, "inner").filter("reply IS NOT NULL")
    rule_passes = (judges.sentiment_correctness().verdict() == PASS).alias(
        "rule_passes"
    )
    counts = aggregate(
        votes.join(
            with_strict_insight(predictions).select("output_id", rule_passes),
            "output_id",
        ),
        ["model_name"],
        "sum(if(rule_passes, passes, 0)) AS both_pass",
        "sum(if(rule_passes, 0, passes)) AS judge_only",
        "sum(if(rule_passes, fails, 0)) AS rule_only",
        "sum(if(rule_passes, 0, fails)) AS both_fail",
    )
    # Cohen's kappa for a 2x2 table. The denominator is 0 exactly when chance agreement is 1.
    kappa = """
        try_divide(
            2 * (double(both_pass) * both_fail - double(judge_only) * rule_only),
            double(both_pass + judge_only) * (judge_only + both_fail)
                + double(both_pass + rule_only) * (rule_only + both_fail))"""
    return counts.selectExpr(
        "*",
        "(both_pass + both_fail) / (both_pass + judge_only + rule_only + both_fail) AS agreement",
        f"round({kappa}, 9) AS kappa",
    )


def judge_consensus(
    spark: SparkSession,
    source: Source,
    *,
    iterations: int = 10,
    output: Warehouse | None = None,
) -> DataFrame:
    """Combine the judge models' votes into a pass probability for each output.

    Overwrites `judge_accuracies` with each model's estimated accuracy.
    """
    output = output or Warehouse.scratch(spark)
    ballots = materialize(build_ballots(read_table(spark, source, "verdicts")), "items")
    patterns = materialize(count_by(ballots, "ballot"), "ballots")
    accuracies = output.table("judge_accuracies").replace(
        estimate_accuracies(patterns, iterations)
    )
    probabilities = materialize(with_pass_probability(patterns, accuracies), "chances")
    return join_dimension(
        ballots, probabilities, ["ballot"], spread_by=["output_id"]
    ).select("output_id", "judge", F.size("ballot").alias("votes"), "p_pass")
