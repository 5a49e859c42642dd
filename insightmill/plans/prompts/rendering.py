"""Render prompts for reviews in bulk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.templates import (
    fill_template,
    prepare_template,
    render_prompt,
)
from insightmill.operators.joins import fan_out, join_dimension
from insightmill.operators.prompts import (
    FEW_SHOT_ANCHOR,
    build_example_blocks,
    filter_complete_examples,
)
from insightmill.operators.reviews import get_latest_reviews
from insightmill.operators.similarity import nearest_examples
from insightmill.registry import PromptRegistry
from insightmill.session import estimate_partition_count
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import INSIGHT_PROMPT, PRODUCTION

_TEMPLATE_VARIABLES = ("review", "franchiseid", "review_date")
# Per-row memory overhead in a sort, excluding the text columns.
_ROW_BYTES = 64


def render_prompts(
    spark: SparkSession,
    source: Source,
    *,
    alias: str = PRODUCTION,
    output: Warehouse | None = None,
) -> DataFrame:
    """Render every template `alias` points to with each review's latest text, shop and date."""
    templates = PromptRegistry(spark, source, output).behind_alias(alias)
    prepared = prepare_template("template_text", _TEMPLATE_VARIABLES).alias("template")
    reviews = get_latest_reviews(read_table(spark, source, "reviews"))
    prompt = fill_template(
        F.col("template"), **{name: name for name in _TEMPLATE_VARIABLES}
    )
    return fan_out(
        reviews, templates.select("prompt_name", "prompt_version", prepared)
    ).select("review_id", "prompt_name", "prompt_version", prompt.alias("prompt"))


def nearest_few_shot_examples(
    spark: SparkSession,
    source: Source,
    *,
    prompt_name: str = INSIGHT_PROMPT,
    count: int = 2,
) -> DataFrame:
    """Select the `count` most similar few-shot examples for each review."""
    return nearest_examples(
        *_read_reviews_and_examples(spark, source, prompt_name), count
    )


def nearest_few_shot_prompts(
    spark: SparkSession,
    source: Source,
    *,
    prompt_name: str = INSIGHT_PROMPT,
    count: int = 2,
    anchor: str = FEW_SHOT_ANCHOR,
    output: Warehouse | None = None,
) -> DataFrame:
    """Render the production prompt for each review with its most similar few-shot examples.

    The prompts can be passed to `complete`. Raises `ValueError` if the template lacks `anchor`.
    """
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, PRODUCTION)
    if anchor not in prompt.template:
        raise ValueError(
            f"version {prompt.version} of {prompt_name} does not contain {anchor!r}"
        )
    reviews, examples = _read_reviews_and_examples(spark, source, prompt_name)
    neighbors = nearest_examples(reviews, examples, count)
    num_partitions = estimate_partition_count(
        spark, _estimate_sort_bytes(reviews, examples, count)
    )
    reviews, neighbors = (
        df.repartition(num_partitions, "review_id") for df in (reviews, neighbors)
    )
    selected_examples = join_dimension(
        neighbors, examples, ["shot_id"], spread_by=["review_id"]
    )
    blocks = build_example_blocks(selected_examples, by="review_id", ordinal="slot")
    rendered = render_prompt(
        prompt.template.replace(anchor, "{{_block}}" + anchor),
        _block=F.coalesce("block", F.lit("")),
        review="review",
    )
    return reviews.join(blocks, "review_id", "left").select(
        "review_id",
        F.lit(prompt.version).alias("prompt_version"),
        rendered.alias("prompt"),
    )


def _estimate_sort_bytes(reviews: DataFrame, examples: DataFrame, count: int) -> float:
    """Estimate the sort size in bytes of the reviews, their examples and the example blocks."""
    example_bytes = F.octet_length("example_input") + F.octet_length("example_output")
    num_examples, avg_example_bytes = examples.agg(
        F.count("*"), F.avg(example_bytes + _ROW_BYTES)
    ).first()
    num_reviews, review_bytes = reviews.agg(
        F.count("*"), F.sum(F.col("review_bytes") + _ROW_BYTES)
    ).first()
    return (review_bytes or 0) + 2 * num_reviews * min(count, num_examples) * (
        avg_example_bytes or 0
    )


def _read_reviews_and_examples(
    spark: SparkSession, source: Source, prompt_name: str
) -> tuple[DataFrame, DataFrame]:
    raw_reviews = read_table(
        spark, source, "reviews", "new_id", "review", "ingested_at"
    )
    examples = filter_complete_examples(read_table(spark, source, "few_shot_examples"))
    # Precompute the byte length so reviews can be counted and sized without shuffling their text.
    reviews_with_size = raw_reviews.withColumn("review_bytes", F.octet_length("review"))
    return (
        get_latest_reviews(reviews_with_size).filter("review_bytes IS NOT NULL"),
        examples.filter(F.col("prompt_name") == prompt_name),
    )
