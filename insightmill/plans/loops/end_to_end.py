"""Run the full prompt lifecycle from a single entry point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.models import Model, dry_run
from insightmill.operators.judges import STANDARD_JUDGES, Judge
from insightmill.operators.relational import create_literal_df
from insightmill.operators.verdicts import pass_rate, with_passed
from insightmill.plans.evaluation.runs import (
    BASELINE_RUN,
    resolve_run_prompts,
    choose_judges,
    record_runs,
)
from insightmill.plans.inference.deployment import deploy, read_deliveries
from insightmill.plans.model_jobs import model_job
from insightmill.plans.monitoring.dashboard import write_reports
from insightmill.plans.prompts.versions import write_prompt_versions
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import INSIGHT_PROMPT, SENTIMENT_JUDGE


@model_job(model=dry_run.EXTRACTOR, published=True)
def review_loop_end_to_end(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    judges: Sequence[Judge] = STANDARD_JUDGES,
    judge_model: Model | None = None,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Store the prompts, evaluate both aliases, run production on all reviews and write reports.

    All tables are written to `output` and its catalog schema, which is created if missing.
    Returns a row per alias with the correct sentiment count and total scored golden examples, plus
    a "report" row per sentiment in the deployed table. Aliases are not reassigned. If set,
    `judge_model` replaces `judges` and evaluates using the instructions in the judges table.
    """
    registry = PromptRegistry(spark, source, output)
    runs = resolve_run_prompts(registry, prompt_name)
    golden = read_table(spark, source, "golden_reviews")
    reviews = read_deliveries(spark, source)
    judges = choose_judges(spark, source, judges, judge_model)

    write_prompt_versions(registry, output)
    output.table("prompt_aliases").replace(registry.aliases())
    verdicts = record_runs(golden, runs, model, judges, output)
    sentiment_shares = write_reports(
        deploy(reviews, runs[BASELINE_RUN], model, output), output
    )

    stages = create_literal_df(
        spark,
        [
            {
                "run_name": run_name,
                "stage": prompt.alias,
                "prompt_version": prompt.version,
            }
            for run_name, prompt in runs.items()
        ],
    )
    scores = pass_rate(
        with_passed(verdicts.filter(F.col("judge") == SENTIMENT_JUDGE)), ["run_name"]
    )
    evaluation_summary = stages.join(scores, "run_name", "left").select(
        "stage",
        F.lit(SENTIMENT_JUDGE).alias("label"),
        "prompt_version",
        F.zeroifnull("n_passed").alias("cnt"),
        F.zeroifnull("n_scored").alias("total"),
    )
    report_summary = sentiment_shares.select(
        F.lit("report"),
        "sentiment",
        F.lit(runs[BASELINE_RUN].version),
        "cnt",
        sentiment_shares.agg(F.sum("cnt")).scalar(),
    )
    return evaluation_summary.union(report_summary)
