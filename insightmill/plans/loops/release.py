"""Gate promotion to the production alias on evaluation results."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.models import Model, dry_run
from insightmill.operators.comparison import compare_pass_rates, decide_promotion
from insightmill.operators.judges import (
    STANDARD_JUDGES,
    Judge,
    ModelPanel,
    get_judge_names,
)
from insightmill.operators.prompts import Prompt
from insightmill.operators.relational import create_literal_df
from insightmill.operators.verdicts import pass_rate, with_passed
from insightmill.plans.evaluation.runs import (
    BASELINE_RUN,
    CANDIDATE_RUN,
    resolve_run_prompts,
    choose_judges,
    record_runs,
)
from insightmill.plans.model_jobs import model_job
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION


class CandidateEvaluation(NamedTuple):
    """Candidate and baseline pass rates (one row per judge) and the promotion decision."""

    rates: DataFrame
    decision: str


@model_job(model=dry_run.EXTRACTOR)
def release_gate(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    judges: Sequence[Judge] = STANDARD_JUDGES,
    judge_model: Model | None = None,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Promote staging to production if at least one judge's pass rate improves and none regresses.

    A promotion appends one assignment to the warehouse's `alias_log`. Both aliases then point to
    the same version, so a rerun promotes nothing. If `judge_model` is set, it replaces `judges`
    and scores responses using the instructions in the judges table.
    """
    registry = PromptRegistry(spark, source, output)
    production, staging = resolve_run_prompts(registry, prompt_name).values()
    golden = read_table(spark, source, "golden_reviews")
    judges = choose_judges(spark, source, judges, judge_model)
    evaluation = evaluate_candidate(golden, production, staging, model, judges, output)
    promoted = evaluation.decision == "promote"
    if promoted:
        registry.set_alias(prompt_name, PRODUCTION, staging.version)
    return evaluation.rates.select(
        "judge",
        F.col("base_rate").alias("production_rate"),
        F.col("candidate_rate").alias("staging_rate"),
        F.lit(promoted).alias("promoted"),
        F.lit((staging if promoted else production).version).alias("version_after"),
    )


@model_job(model=dry_run.EXTRACTOR, judge_model=dry_run.JUDGE)
def model_judged_comparison(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    judge_model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Evaluate production and staging with LLM judges and compare their pass rates.

    Judge instructions come from the judges table. `advice` is the decision the release gate would
    make on these rates; no alias is updated.
    """
    runs = resolve_run_prompts(PromptRegistry(spark, source, output), prompt_name)
    judges = [ModelPanel(read_table(spark, source, "judges"), judge_model)]
    golden = read_table(spark, source, "golden_reviews")
    evaluation = evaluate_candidate(golden, *runs.values(), model, judges, output)
    return evaluation.rates.withColumn("advice", F.lit(evaluation.decision)).selectExpr(
        "judge",
        "base_scored AS production_scored",
        "candidate_scored AS staging_scored",
        "base_rate AS production_rate",
        "candidate_rate AS staging_rate",
        "advice",
    )


def evaluate_candidate(
    golden: DataFrame,
    baseline: Prompt,
    candidate: Prompt,
    model: Model,
    judges: Sequence[Judge],
    output: Warehouse,
    max_loss: float = 0.0,
) -> CandidateEvaluation:
    """Compare the candidate with the baseline and decide whether to promote it.

    Records a run for each prompt and appends the pass rates to `evaluation_pass_rates`.
    """
    spark = golden.sparkSession
    runs = {BASELINE_RUN: baseline, CANDIDATE_RUN: candidate}
    verdicts = with_passed(record_runs(golden, runs, model, judges, output))
    rates = output.table("evaluation_pass_rates").append(
        pass_rate(verdicts, ["run_id", "run_name", "prompt_version", "judge"])
    )
    comparison = compare_pass_rates(
        rates.withColumn("run_id", F.col("run_name")),
        create_literal_df(
            spark, [{"run_id": CANDIDATE_RUN, "baseline_run_id": BASELINE_RUN}]
        ),
        get_judge_names(spark, judges),
    ).withColumns(
        {
            "base_version": F.lit(baseline.version),
            "candidate_version": F.lit(candidate.version),
        }
    )
    decision_row = decide_promotion(comparison, max_loss=max_loss).first()
    if decision_row is None:
        raise ValueError("there is no judge to decide by")
    return CandidateEvaluation(comparison, decision_row.decision)
