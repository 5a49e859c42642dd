"""Manage prompt versions and their aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.operators.prompts import FEW_SHOT_ANCHOR, build_few_shot_prompts
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, materialize, read_table
from insightmill.vocabulary import PRODUCTION, STAGING


def prompt_versions(
    spark: SparkSession, source: Source, *, output: Warehouse | None = None
) -> DataFrame:
    """Assign version numbers to the registered templates of each prompt name.

    Overwrites the `prompt_versions` table.
    """
    output = output or Warehouse.scratch(spark)
    return write_prompt_versions(PromptRegistry(spark, source, output), output)


def resolve_prompt_aliases(
    spark: SparkSession, source: Source, *, output: Warehouse | None = None
) -> DataFrame:
    """Resolve each alias to its version and template, and flag dangling aliases.

    `PromptRegistry.load` accepts any URI listed here and raises if it is unresolved.
    """
    return PromptRegistry(spark, source, output).aliases()


def register_few_shot_version(
    spark: SparkSession,
    source: Source,
    *,
    anchor: str = FEW_SHOT_ANCHOR,
    output: Warehouse | None = None,
) -> DataFrame:
    """Register a few-shot variant of each production prompt and point staging at it.

    Examples are inserted before `anchor`. Prompts with no anchor or no examples are skipped, with
    the reason in `status`. Appends to the warehouse's `prompt_log` and `alias_log`.
    """
    registry = PromptRegistry(spark, source, output or Warehouse.scratch(spark))
    examples = read_table(spark, source, "few_shot_examples")
    latest = registry.versions().filter("is_latest")
    variants = (
        build_few_shot_prompts(registry.behind_alias(PRODUCTION), examples, anchor)
        .join(
            latest.selectExpr("prompt_name", "prompt_version + 1 AS next_version"),
            "prompt_name",
        )
        .selectExpr(
            "prompt_name",
            "prompt_version AS base_version",
            "examples",
            "coalesce(problem, 'registered') AS status",
            "if(problem IS NULL, next_version, NULL) AS new_version",
            "few_shot_text AS template_text",
        )
    )
    variants = materialize(variants, "variants")
    valid_variants = variants.filter("status = 'registered'")
    message = (
        "format_string('Add %s worked examples to version %s', examples, base_version)"
    )
    registry.register_all(
        valid_variants.selectExpr(
            "prompt_name", "template_text", f"{message} AS commit_message"
        )
    )
    staging_versions = valid_variants.selectExpr(
        "prompt_name", "new_version AS prompt_version"
    )
    registry.set_aliases(staging_versions.withColumn("alias_name", F.lit(STAGING)))
    return variants


def write_prompt_versions(registry: PromptRegistry, output: Warehouse) -> DataFrame:
    """Overwrite the `prompt_versions` table and return it."""
    columns = (
        "prompt_name",
        "prompt_version",
        "seq",
        "template_text",
        "commit_message",
    )
    versions = registry.versions().select(*columns, "is_latest")
    return output.table("prompt_versions").replace(versions)
