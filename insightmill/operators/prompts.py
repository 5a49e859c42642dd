"""Prompt versions, aliases and few-shot variants, derived from append-only logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insightmill.operators.joins import join_dimension
from insightmill.operators.relational import latest_per_key

# Prefix of a prompt URI, as in prompts:/name@alias.
URI_SCHEME = "prompts:/"

# Few-shot examples go before the target input so the model does not mistake it for an example.
FEW_SHOT_ANCHOR = "Review:\n{{review}}"
_EXAMPLE_LAYOUT = "\n# Example %s\nReview: %s\nOutput: %s\n"
_TARGET_HEADING = "\n# Target\n"


@dataclass(frozen=True)
class Prompt:
    """A prompt version, pinned so that reassigning an alias cannot affect a running job."""

    name: str
    version: int
    template: str
    alias: str | None = None


def prompt_versions(prompt_log: DataFrame) -> DataFrame:
    """Add `prompt_version` and `is_latest`. Versions are ordered by `seq`, so they are stable."""
    version_window = Window.partitionBy("prompt_name").orderBy("seq")
    return prompt_log.withColumns(
        {
            "prompt_version": F.row_number().over(version_window),
            "is_latest": F.lead("seq").over(version_window).isNull(),
        }
    )


def prompt_aliases(alias_log: DataFrame) -> DataFrame:
    """Return the most recently assigned version for each prompt name and alias."""
    assignments = alias_log.select("prompt_name", "alias_name", "prompt_version", "seq")
    return latest_per_key(assignments, ["prompt_name", "alias_name"], ["seq"]).drop(
        "seq"
    )


def resolve_aliases(prompt_log: DataFrame, alias_log: DataFrame) -> DataFrame:
    """Return each alias with its URI and template; `resolved` is false if its version is missing."""
    return (
        prompt_aliases(alias_log)
        .join(prompt_versions(prompt_log), ["prompt_name", "prompt_version"], "left")
        .selectExpr(
            "prompt_name",
            "alias_name",
            f"concat('{URI_SCHEME}', prompt_name, '@', alias_name) AS uri",
            "prompt_version",
            "template_text",
            "template_text IS NOT NULL AS resolved",
        )
    )


def resolve_prompt(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add prompt_version and template_text by looking up each row's `uri`.

    `aliases` is the output of `resolve_aliases`. An unresolved URI fails the query.
    """
    lookup_cols = ("prompt_version", "template_text")
    templates = aliases.filter("resolved").select("uri", *lookup_cols)
    unresolved_error = F.raise_error(
        F.format_string("%s does not resolve to a prompt", "uri")
    )
    joined = join_dimension(df, templates, ["uri"], spread_by=(), how="left")
    return joined.withColumns(
        {name: F.coalesce(name, unresolved_error) for name in lookup_cols}
    )


def alias_periods(alias_log: DataFrame, changes_only: bool = False) -> DataFrame:
    """Return the SCD Type 2 alias history: `period_no`, `valid_from` and `valid_to` (null if open).

    With `changes_only`, reassigning an alias to its current version does not start a new period.
    """
    alias_window = Window.partitionBy("prompt_name", "alias_name").orderBy(
        "assigned_at", "seq"
    )
    if changes_only:
        with_previous_version = alias_log.withColumn(
            "before", F.lag("prompt_version").over(alias_window)
        )
        alias_log = with_previous_version.filter(
            "before IS DISTINCT FROM prompt_version"
        )
    return alias_log.select(
        "prompt_name",
        "alias_name",
        "prompt_version",
        F.row_number().over(alias_window).alias("period_no"),
        F.col("assigned_at").alias("valid_from"),
        F.lead("assigned_at").over(alias_window).alias("valid_to"),
    )


def filter_complete_examples(examples: DataFrame) -> DataFrame:
    """Keep the few-shot examples that have both an input and an output."""
    return examples.filter("example_input IS NOT NULL AND example_output IS NOT NULL")


def build_example_blocks(
    examples: DataFrame, by: str, ordinal: str = "ordinal"
) -> DataFrame:
    """Return the few-shot example count (`examples`) and formatted text (`block`) per `by` group.

    Each group holds the examples for a single prompt, so it is safe to collect into one row.
    """
    example_struct = F.struct(
        F.isnull(ordinal), ordinal, "shot_id", "example_input", "example_output"
    )
    formatted_examples = F.transform(
        F.array_sort(F.collect_list(example_struct)),
        lambda example, index: F.format_string(
            _EXAMPLE_LAYOUT,
            index + 1,
            example["example_input"],
            example["example_output"],
        ),
    )
    block = F.concat(F.array_join(formatted_examples, ""), F.lit(_TARGET_HEADING))
    return examples.groupBy(by).agg(
        F.count("*").alias("examples"), block.alias("block")
    )


def build_few_shot_prompts(
    prompts: DataFrame, examples: DataFrame, anchor: str = FEW_SHOT_ANCHOR
) -> DataFrame:
    """Insert each prompt's numbered few-shot examples before every `anchor` in its template.

    Adds `examples` (the example count), `few_shot_text` and `problem`. If the prompt cannot be
    built, `few_shot_text` is null and `problem` is no_anchor or no_examples.
    """
    blocks = build_example_blocks(filter_complete_examples(examples), by="prompt_name")
    has_anchor = F.contains("template_text", F.lit(anchor))
    problem = F.when(~has_anchor, "no_anchor").when(F.isnull("block"), "no_examples")
    few_shot_text = F.replace(
        "template_text", F.lit(anchor), F.concat("block", F.lit(anchor))
    )
    return prompts.join(blocks, "prompt_name", "left").select(
        *prompts.columns,
        F.zeroifnull("examples").alias("examples"),
        problem.alias("problem"),
        F.when(has_anchor, few_shot_text).alias("few_shot_text"),
    )
