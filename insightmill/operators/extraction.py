"""Insight extraction from reviews: prompt rendering, inference, reply parsing and tracing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightmill.functions.json_text import to_json_with_nulls
from insightmill.functions.templates import render_prompt
from insightmill.functions.times import from_epoch_micros, utc_now
from insightmill.models import Model
from insightmill.operators.inference import complete
from insightmill.operators.prompts import Prompt
from insightmill.operators.relational import expand_variants
from insightmill.operators.replies import with_strict_insight


def render_review_prompt(prompt: Prompt, text_col: str = "review") -> Column:
    """Render the prompt from `text_col`. Null text yields a null prompt, which is never sent."""
    return F.when(
        F.isnotnull(text_col), render_prompt(prompt.template, review=text_col)
    )


def run_prompt(
    df: DataFrame, prompt: Prompt, model: Model, text_col: str = "review"
) -> DataFrame:
    """Render `prompt` with each row's text and send it to the model.

    Adds the columns of `complete`, and the `prompt_version` and `alias_name` that were used.
    """
    return complete(df, render_review_prompt(prompt, text_col), model).withColumns(
        _provenance_columns(prompt)
    )


def run_prompts(
    df: DataFrame,
    prompts: Mapping[str, Prompt],
    model: Model,
    label: str,
    text_col: str = "review",
) -> DataFrame:
    """Like `run_prompt`, once per entry of `prompts`, with the entry's key in the column `label`.

    All prompts share one scan and one inference stage, and therefore one concurrency limit.
    """
    variants = [
        {label: name, **_provenance_columns(prompt)} for name, prompt in prompts.items()
    ]
    rendered_prompt = F.coalesce(
        *(
            F.when(F.col(label) == name, render_review_prompt(p, text_col))
            for name, p in prompts.items()
        )
    )
    return complete(expand_variants(df, variants), rendered_prompt, model)


def generate_review_insights(df: DataFrame, prompt: Prompt, model: Model) -> DataFrame:
    """Run the prompt and add the insights table columns: insight, prompt_version, processed_at."""
    return run_prompt(df, prompt, model).select(
        *df.columns,
        F.col("reply").alias("insight"),
        "prompt_version",
        utc_now().alias("processed_at"),
    )


def parse_replies(calls: DataFrame) -> DataFrame:
    """Add the parsed insight fields and an `error_code`: no_input, call_failed, bad_json, null."""
    error_code_expr = """
        CASE WHEN prompt IS NULL THEN 'no_input'
             WHEN reply IS NULL THEN 'call_failed'
             WHEN parsed IS NULL THEN 'bad_json' END AS error_code"""
    return with_strict_insight(calls).select(
        *calls.columns, "parsed.*", F.expr(error_code_expr)
    )


def extract_insights(
    df: DataFrame, prompt: Prompt, model: Model, text_col: str = "review"
) -> DataFrame:
    """Apply `run_prompt`, then `parse_replies`. Raw replies are kept to re-parse without a call."""
    return parse_replies(run_prompt(df, prompt, model, text_col))


def build_inference_traces(
    calls: DataFrame, model: Model, key: Sequence[str], text_col: str = "review"
) -> DataFrame:
    """Convert stored `run_prompt` results to trace_spans rows; `key` identifies a call.

    Each trace has one llm span per attempt under a root span whose request is only the input text.
    Using the full prompt there would prevent pairing traces by request across prompt versions.
    """
    attempted_calls = calls.filter("size(attempts) > 0").withColumns(
        {
            "first_attempt": F.expr("attempts[0]"),
            "last_attempt": F.element_at("attempts", -1),
            "root_request": to_json_with_nulls(F.struct(text_col)),
            "model_name": F.lit(model.name),
        }
    )
    root_span = """
        named_struct(
            'started_at', first_attempt.started_at,
            'latency_ms',
                (last_attempt.started_at - first_attempt.started_at) DIV 1000
                + last_attempt.latency_ms,
            'input_tokens', NULL,
            'output_tokens', NULL,
            'error_code', last_attempt.error_code,
            'error_message', last_attempt.error_message)"""
    spans = attempted_calls.withColumn(
        "trace_id", F.xxhash64(*key, "first_attempt.started_at")
    ).selectExpr(
        "*", f"posexplode(concat(array({root_span}), attempts)) AS (step, span)"
    )
    return spans.withColumn(
        "started_at", from_epoch_micros("span.started_at")
    ).selectExpr(
        "xxhash64(trace_id, step) AS span_id",
        "trace_id",
        "if(step = 0, NULL, xxhash64(trace_id, 0)) AS parent_span_id",
        "if(step = 0, 'predict', 'chat') AS span_name",
        "if(step = 0, 'chain', 'llm') AS span_type",
        "if(step = 0, NULL, model_name) AS model_name",
        "if(step = 0, NULL, alias_name) AS alias_name",
        "if(step = 0, NULL, prompt_version) AS prompt_version",
        "started_at",
        "span.latency_ms",
        "if(step = 0, root_request, prompt) AS request",
        "if(span.error_code IS NULL, reply, NULL) AS response",
        "span.input_tokens",
        "span.output_tokens",
        "span.error_code",
    )


def _provenance_columns(prompt: Prompt) -> dict[str, Column]:
    return {
        "prompt_version": F.lit(prompt.version),
        "alias_name": F.lit(prompt.alias).cast("string"),
    }
