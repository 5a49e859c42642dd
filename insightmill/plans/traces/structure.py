"""Attribute trace spans to their predictions and prompt versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.operators.joins import point_in_time_join
from insightmill.operators.prompts import alias_periods
from insightmill.operators.span_trees import span_paths, summarize_traces
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import INSIGHT_PROMPT


def trace_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spans into one row per prediction and flag whether it can be paired across runs."""
    return summarize_traces(read_table(spark, source, "trace_spans"))


def span_tree_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each span's path to its root so that nested and retried calls can be attributed."""
    columns = ("trace_id", "span_id", "parent_span_id", "span_name")
    return span_paths(read_table(spark, source, "trace_spans", *columns))


def stale_prompt_calls(
    spark: SparkSession,
    source: Source,
    *,
    prompt_name: str = INSIGHT_PROMPT,
    output: Warehouse | None = None,
) -> DataFrame:
    """List calls whose prompt version differs from the one their alias pointed to at call start."""
    alias_log = PromptRegistry(spark, source, output).alias_log
    periods = alias_periods(alias_log.filter(F.col("prompt_name") == prompt_name))
    columns = ("span_id", "span_type", "alias_name", "started_at", "prompt_version")
    calls = (
        read_table(spark, source, "trace_spans", *columns)
        .filter(
            "span_type = 'llm' AND alias_name IS NOT NULL AND prompt_version IS NOT NULL"
        )
        .withColumnRenamed("prompt_version", "used_version")
        .drop("span_type")
    )
    # Deduplicate spans last so that only the few stale calls are shuffled.
    return (
        point_in_time_join(calls, periods, "started_at", ["alias_name"])
        .filter("used_version IS DISTINCT FROM prompt_version")
        .selectExpr(
            *calls.columns, "prompt_version AS due_version", "valid_from AS due_since"
        )
        .distinct()
    )
