"""Jobs that run new evaluations of prompt versions on the golden set."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightmill.functions.ratios import safe_divide
from insightmill.functions.templates import fill_template, prepare_template
from insightmill.functions.times import utc_now
from insightmill.models import Model, dry_run
from insightmill.operators.evaluation import (
    PREDICTION_KEY,
    build_eval_records,
    evaluate,
    predict,
)
from insightmill.operators.extraction import (
    run_prompts,
    build_inference_traces,
    parse_replies,
)
from insightmill.operators.inference import complete
from insightmill.operators.joins import fan_out
from insightmill.operators.judges import STANDARD_JUDGES, Judge, ModelPanel
from insightmill.operators.prompts import Prompt
from insightmill.operators.relational import aggregate, create_literal_df
from insightmill.operators.span_trees import summarize_traces
from insightmill.plans.model_jobs import model_job
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, read_table
from insightmill.sources.schemas import conform_to_schema
from insightmill.sources.tables import Table
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION, STAGING

# Stored run names for the baseline and candidate in a comparison.
BASELINE_RUN = "eval_v1"
CANDIDATE_RUN = "eval_v2"


@model_job(model=dry_run.EXTRACTOR)
def evaluate_prompt_versions(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    judges: Sequence[Judge] = STANDARD_JUDGES,
    judge_model: Model | None = None,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Run the production and staging prompts on the golden set and score every response.

    Both runs are persisted with their responses, traces and verdicts; see `record_runs`. If
    `judge_model` is set, it replaces `judges` and uses the instructions in the judges table.
    """
    runs = resolve_run_prompts(PromptRegistry(spark, source, output), prompt_name)
    judges = choose_judges(spark, source, judges, judge_model)
    verdicts = record_runs(
        read_table(spark, source, "golden_reviews"), runs, model, judges, output
    )
    return verdicts.select(
        "run_name", "example_id", "judge", "prompt_version", "verdict"
    )


@model_job(model=dry_run.EXTRACTOR)
def evaluation_traces(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Trace both prompt aliases on the golden set and return every call attempt with its input.

    Compare rows with the same `request_hash` to see how a prompt change affects the response and
    token usage. Spans, including their latencies, are appended to `trace_spans`.
    """
    runs = resolve_run_prompts(PromptRegistry(spark, source, output), prompt_name)
    golden = read_table(spark, source, "golden_reviews", "example_id", "review")
    calls = run_prompts(golden, runs, model, label="run_name")
    spans = output.table("trace_spans").append(
        build_inference_traces(calls, model, PREDICTION_KEY)
    )
    root_spans = summarize_traces(spans).selectExpr(
        "trace_id", "request_hash", "request AS inputs"
    )
    result_cols = ("response", "input_tokens", "output_tokens", "error_code")
    return (
        spans.filter("span_type = 'llm'")
        .join(root_spans, "trace_id")
        .select("request_hash", "inputs", "alias_name", "prompt_version", *result_cols)
    )


@model_job(model=dry_run.EXTRACTOR)
def prompt_version_sweep(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Evaluate all registered versions on the golden set in one job and rank them by accuracy."""
    versions = PromptRegistry(spark, source, output).versions(prompt_name)
    template = prepare_template("template_text", ["review"]).alias("template")
    golden = read_table(spark, source, "golden_reviews", "review", "expected_sentiment")
    templates = versions.select("prompt_version", template)
    requests = fan_out(golden.filter("review IS NOT NULL"), templates)
    calls = complete(requests, fill_template(F.col("template"), review="review"), model)
    results = parse_replies(calls).selectExpr(
        "prompt_version",
        "reply IS NULL AS failed",
        "sentiment = expected_sentiment AS correct",
    )
    # Placeholder rows retain every version when the golden set is empty, without affecting counts.
    padded = results.unionByName(
        versions.select("prompt_version"), allowMissingColumns=True
    )
    scores = aggregate(
        padded,
        ["prompt_version"],
        "count_if(failed) AS failed",
        "count_if(NOT failed) AS scored",
        "count_if(correct) AS correct",
    ).withColumn("accuracy", safe_divide("correct", "scored"))
    return scores.withColumn("place", F.rank().over(Window.orderBy(F.desc("accuracy"))))


def resolve_run_prompts(
    registry: PromptRegistry, prompt_name: str
) -> dict[str, Prompt]:
    """Resolve the production alias for the baseline run and the staging alias for the candidate."""
    return {
        BASELINE_RUN: registry.load_alias(prompt_name, PRODUCTION),
        CANDIDATE_RUN: registry.load_alias(prompt_name, STAGING),
    }


def choose_judges(
    spark: SparkSession,
    source: Source,
    judges: Sequence[Judge],
    judge_model: Model | None,
) -> Sequence[Judge]:
    """Return a model panel built from the judges table if `judge_model` is set, else `judges`."""
    return (
        [ModelPanel(read_table(spark, source, "judges"), judge_model)]
        if judge_model
        else judges
    )


def record_runs(
    golden: DataFrame,
    runs: Mapping[str, Prompt],
    model: Model,
    judges: Sequence[Judge],
    output: Warehouse,
) -> DataFrame:
    """Evaluate the named runs, persist their results and return the stored verdicts.

    The first run is the baseline for the others. Appends to `eval_runs`, `eval_outputs`, `verdicts`
    and `trace_spans` using the schemas of the corresponding input tables, so every comparison and
    trace report can also run against the warehouse.
    """
    run_ids = _start_runs(output.table("eval_runs"), runs)
    outputs_table = output.table("eval_outputs")
    verdicts_table = output.table("verdicts")

    def write_outputs(predictions: DataFrame) -> DataFrame:
        id_exprs = (
            F.when(F.col("run_name") == name, run_id)
            for name, run_id in run_ids.items()
        )
        metadata_cols = {
            "output_id": _generate_ids(outputs_table, "output_id"),
            "run_id": F.coalesce(*id_exprs).cast("bigint"),
            "error_code": F.expr("try_element_at(attempts, -1).error_code"),
        }
        return outputs_table.append(predictions.withColumns(metadata_cols))

    predictor = partial(predict, runs=runs, model=model)
    key_cols = ["output_id", "run_id", *PREDICTION_KEY]
    predictions, verdicts = evaluate(
        build_eval_records(golden), predictor, judges, key_cols, write_outputs
    )
    output.table("trace_spans").append(
        build_inference_traces(predictions, model, ["output_id"])
    )
    audit_cols = {
        "verdict_id": _generate_ids(verdicts_table, "verdict_id"),
        "judged_at": utc_now(),
    }
    return verdicts_table.append(verdicts.withColumns(audit_cols))


def _start_runs(table: Table, runs: Mapping[str, Prompt]) -> dict[str, int]:
    """Record the start of each run and return the run IDs, which later runs will not reuse."""
    first_id = 1 + (
        table.read().agg(F.max("run_id")).first()[0] if table.exists() else 0
    )
    run_ids = {name: first_id + offset for offset, name in enumerate(runs)}
    records = [
        {"run_id": run_ids[name], "run_name": name, "prompt_version": prompt.version}
        for name, prompt in runs.items()
    ]
    metadata_cols = {
        "baseline_run_id": F.when(F.col("run_id") != first_id, first_id),
        "started_at": utc_now(),
    }
    table.append(
        conform_to_schema(
            create_literal_df(table.spark, records).withColumns(metadata_cols),
            "eval_runs",
        )
    )
    return run_ids


def _generate_ids(table: Table, column: str) -> Column:
    """Generate unique IDs above the table's maximum. Allowing gaps avoids coordinating tasks."""
    max_id = (
        table.read().agg(F.zeroifnull(F.max(column))).scalar() if table.exists() else 0
    )
    return F.monotonically_increasing_id() + max_id + 1
