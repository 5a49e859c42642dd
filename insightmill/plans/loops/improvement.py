"""Automated prompt improvement in response to degraded quality metrics."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.models import Model, dry_run
from insightmill.operators.extraction import generate_review_insights
from insightmill.operators.joins import join_dimension
from insightmill.operators.judges import STANDARD_JUDGES, Judge
from insightmill.operators.metrics import daily_quality, detect_degradation, is_degraded
from insightmill.operators.prompts import (
    Prompt,
    build_few_shot_prompts,
    filter_complete_examples,
)
from insightmill.operators.relational import limit_rows, create_literal_df
from insightmill.plans.evaluation.runs import choose_judges
from insightmill.plans.inference.deployment import deploy, read_deliveries
from insightmill.plans.inference.insights_table import INSIGHTS_TABLE
from insightmill.plans.loops.release import evaluate_candidate
from insightmill.plans.model_jobs import model_job
from insightmill.registry import PromptRegistry, UnresolvedPromptError
from insightmill.sources import Source, Warehouse, materialize, read_table
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION, STAGING

_STEP_COLUMNS = {
    "step": "int",
    "action": "string",
    "candidate_version": "int",
    "production_rate": "double",
    "candidate_rate": "double",
    "decision": "string",
    "production_version": "int",
    "open_alerts": "bigint",
    "control_alerts": "bigint",
}


@model_job(model=dry_run.EXTRACTOR)
def prompt_improvement_loop(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    judges: Sequence[Judge] = STANDARD_JUDGES,
    prompt_name: str = INSIGHT_PROMPT,
    judge_model: Model | None = None,
    max_loss: float = 0.0,
) -> DataFrame:
    """Evaluate candidate prompts while quality alerts are open, deploying any that beat production.

    As a control, the degraded days are first reprocessed with the unchanged prompt. The remaining
    alerts are counted in `control_alerts`; a candidate is only an improvement if it leaves fewer.

    The first candidate is the staging version; later ones add progressively more few-shot examples.
    A candidate is deployed and promoted to production if it raises a judge's pass rate and lowers
    none by more than `max_loss`. If none qualifies but the control reduced alerts, the unchanged
    prompt is redeployed. The final decision is "recovered" if every degraded day has returned to
    its baseline, and "exhausted" otherwise.

    Returns a row per step, also appended to `improvement_steps`. Rates are averaged across judges.
    """
    registry = PromptRegistry(spark, source, output)
    production = original = registry.load_alias(prompt_name, PRODUCTION)
    golden = read_table(spark, source, "golden_reviews")
    reviews = read_deliveries(spark, source)
    examples = read_table(spark, source, "few_shot_examples")
    judges = choose_judges(spark, source, judges, judge_model)

    insights_table = output.table(INSIGHTS_TABLE)
    insights = (
        insights_table.read()
        if insights_table.exists()
        else read_table(spark, source, INSIGHTS_TABLE)
    )
    alerts = materialize(
        detect_degradation(daily_quality(insights)).filter("degraded"), "alerts"
    )
    state = {"production_version": production.version, "open_alerts": alerts.count()}
    steps = []

    def record_step(action: str, decision: str, **details: object) -> None:
        steps.append(
            {"step": len(steps), "action": action, "decision": decision}
            | details
            | state
        )

    record_step("monitor", "degraded" if state["open_alerts"] else "healthy")
    if not state["open_alerts"]:
        return _append_steps(steps, output)

    degraded_days = alerts.select("review_date").distinct()
    affected_reviews = join_dimension(
        reviews, degraded_days, ["review_date"], spread_by=["review_id"]
    )
    state["control_alerts"] = _count_open_alerts(
        alerts, generate_review_insights(affected_reviews, production, model)
    )
    control_reduces_alerts = state["control_alerts"] < state["open_alerts"]
    record_step("answer the degraded days with the unchanged prompt", "control")

    revisions = _generate_candidates(registry, production, examples)
    while state["open_alerts"] and (revision := next(revisions, None)):
        action, candidate = revision
        evaluation = evaluate_candidate(
            golden, production, candidate, model, judges, output, max_loss
        )
        if evaluation.decision == "promote":
            # Update the alias last, so a failed deployment leaves production unchanged.
            state["open_alerts"] = _count_open_alerts(
                alerts, deploy(reviews, candidate, model, output)
            )
            registry.set_alias(prompt_name, PRODUCTION, candidate.version)
            production = replace(candidate, alias=PRODUCTION)
            state["production_version"] = production.version
        mean_rates = evaluation.rates.selectExpr(
            "avg(base_rate) AS production_rate", "avg(candidate_rate) AS candidate_rate"
        )
        record_step(
            action,
            evaluation.decision,
            candidate_version=candidate.version,
            **mean_rates.first().asDict(),
        )

    if production is original and control_reduces_alerts:
        state["open_alerts"] = _count_open_alerts(
            alerts, deploy(reviews, production, model, output)
        )
        record_step("deploy the unchanged prompt again", "redeploy")
    comparison = (
        "better" if state["open_alerts"] < state["control_alerts"] else "no better"
    )
    record_step(
        f"stop, {comparison} than the control",
        "exhausted" if state["open_alerts"] else "recovered",
    )
    return _append_steps(steps, output)


def _append_steps(steps: Sequence[dict], output: Warehouse) -> DataFrame:
    rows = [
        {
            name: F.lit(step.get(name)).cast(data_type)
            for name, data_type in _STEP_COLUMNS.items()
        }
        for step in steps
    ]
    return output.table("improvement_steps").append(
        create_literal_df(output.spark, rows)
    )


def _count_open_alerts(alerts: DataFrame, insights: DataFrame) -> int:
    """Count alerts that `insights` does not resolve. Alerts for days with no rows stay open.

    Uses the original baselines, as recomputing them would mask a prompt that is equally bad every day.
    """
    baselines = alerts.select("review_date", "metric", "baseline")
    joined = baselines.join(daily_quality(insights), ["review_date", "metric"], "left")
    return joined.filter(F.isnull("share") | is_degraded()).count()


def _generate_candidates(
    registry: PromptRegistry, base: Prompt, examples: DataFrame
) -> Iterator[tuple[str, Prompt]]:
    """Yield (description, candidate) pairs. New versions are registered and staged lazily."""
    try:
        staged = registry.load_alias(base.name, STAGING)
    except UnresolvedPromptError:
        staged = base
    if staged.template != base.template:
        yield "try the staged version", staged

    spark = examples.sparkSession
    example_pool = filter_complete_examples(examples).filter(
        F.col("prompt_name") == base.name
    )
    base_df = create_literal_df(
        spark, [{"prompt_name": base.name, "template_text": base.template}]
    )
    pool_size, num_shots = example_pool.count(), 0
    while num_shots < pool_size:
        num_shots = min(pool_size, max(1, 2 * num_shots))
        selected_examples = limit_rows(
            example_pool, num_shots, [F.asc_nulls_last("ordinal"), "shot_id"]
        )
        template = (
            build_few_shot_prompts(base_df, selected_examples).first().few_shot_text
        )
        if template is None:
            return
        if (
            registry.versions(base.name)
            .filter(F.col("template_text") == template)
            .isEmpty()
        ):
            action = f"add {num_shots} of {pool_size} worked examples to version {base.version}"
            version = registry.register(base.name, template, action).version
            registry.set_alias(base.name, STAGING, version)
            yield action, Prompt(base.name, version, template, STAGING)
