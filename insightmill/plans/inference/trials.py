"""Estimate the impact of a prompt change on live reviews without deploying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import sanitize_sentiment
from insightmill.functions.ratios import safe_divide
from insightmill.functions.templates import placeholder_pattern
from insightmill.models import Model, dry_run
from insightmill.operators.calls import get_model_calls
from insightmill.operators.extraction import (
    run_prompts,
    extract_insights,
    parse_replies,
)
from insightmill.operators.joins import join_dimension
from insightmill.operators.relational import (
    aggregate,
    count_by,
    limit_rows,
    create_literal_df,
    share_of_total,
)
from insightmill.operators.reviews import get_latest_reviews
from insightmill.plans.model_jobs import model_job
from insightmill.registry import PromptRegistry
from insightmill.sources import Source, Warehouse, materialize, read_table
from insightmill.vocabulary import (
    INSIGHT_PROMPT,
    PRODUCTION,
    SENTIMENTS,
    STAGING,
    UNUSABLE,
)


@model_job(model=dry_run.EXTRACTOR)
def shadow_compare_aliases(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
) -> DataFrame:
    """Run the production and staging prompts on all current reviews and count each result pair.

    A result is a sentiment, "unreadable" or "failed". A version shared by both aliases runs once.
    """
    registry = PromptRegistry(spark, source, output)
    prompts = [
        registry.load_alias(prompt_name, alias) for alias in (PRODUCTION, STAGING)
    ]
    deliveries = read_table(spark, source, "reviews", "new_id", "review", "ingested_at")
    reviews = get_latest_reviews(deliveries).filter("review IS NOT NULL")
    calls = run_prompts(
        reviews, {f"v{prompt.version}": prompt for prompt in prompts}, model, "trial"
    )
    results = parse_replies(calls).selectExpr(
        "review_id",
        "prompt_version",
        "if(reply IS NULL, 'failed', coalesce(sentiment, 'unreadable')) AS result",
    )
    result_pairs = aggregate(
        results,
        ["review_id"],
        *(
            f"max(result) FILTER (WHERE prompt_version = {prompt.version}) AS {prompt.alias}_result"
            for prompt in prompts
        ),
    )
    return share_of_total(count_by(result_pairs, "production_result", "staging_result"))


@model_job(model=dry_run.EXTRACTOR)
def sampled_sentiment_estimate(
    spark: SparkSession,
    source: Source,
    *,
    model: Model,
    output: Warehouse,
    prompt_name: str = INSIGHT_PROMPT,
    alias: str = STAGING,
    budget: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate a prompt's sentiment distribution over all reviews from at most `budget` calls.

    Selecting the IDs with the smallest seeded hashes gives a deterministic, uniform sample without
    replacement. IDs are sampled first, and text is fetched only for the sampled reviews.
    """
    prompt = PromptRegistry(spark, source, output).load_alias(prompt_name, alias)
    deliveries = read_table(spark, source, "reviews", "new_id", "review", "ingested_at")
    has_text = "max_by(review IS NOT NULL, ingested_at) AS has_text"
    population = (
        aggregate(deliveries, ["new_id"], has_text).filter("has_text").select("new_id")
    )
    sampled_ids = limit_rows(
        population, budget, [F.xxhash64("new_id", F.lit(seed)), "new_id"]
    )
    ids_with_size = materialize(
        sampled_ids.withColumn("size", population.agg(F.count("*")).scalar()), "drawn"
    )
    sample = get_latest_reviews(
        join_dimension(deliveries, ids_with_size, ["new_id"], ["ingested_at"])
    )

    insights = extract_insights(sample, prompt, model)
    results = insights.select(sanitize_sentiment("sentiment").alias("label"))
    labels = create_literal_df(
        spark, [{"label": name} for name in (*SENTIMENTS, UNUSABLE)]
    )
    totals = ids_with_size.selectExpr(
        "struct(zeroifnull(max(size)) AS population, count(*) AS sampled)"
    )
    return (
        labels.join(count_by(results, "label"), "label", "left")
        .withColumn("totals", totals.scalar())
        .select(
            "label", "totals.*", safe_divide("cnt", "totals.sampled").alias("share")
        )
    )


def batch_token_forecast(
    spark: SparkSession,
    source: Source,
    *,
    prompt_name: str = INSIGHT_PROMPT,
    output: Warehouse | None = None,
) -> DataFrame:
    """Estimate full-batch token usage for each prompt version from historical traces.

    Prompts are not rendered. Their length is derived from the template's static text, its
    placeholder count and the total review length, so one scan of the reviews covers all versions.
    """
    text_stats = read_table(spark, source, "reviews", "review").selectExpr(
        "named_struct('count', count(review), 'chars', coalesce(sum(length(review)), 0))"
    )
    columns = (
        "span_id",
        "span_type",
        "prompt_version",
        "request",
        "input_tokens",
        "output_tokens",
    )
    spans = read_table(spark, source, "trace_spans", *columns)
    usage = aggregate(
        get_model_calls(spans.withColumn("request", F.length("request"))),
        ["prompt_version"],
        "sum(input_tokens) FILTER (WHERE request IS NOT NULL) AS tokens",
        "sum(request) FILTER (WHERE input_tokens IS NOT NULL) AS chars",
        "avg(output_tokens) AS tokens_per_reply",
    )
    placeholder = placeholder_pattern("review")
    measures = {
        "placeholders": F.regexp_count("template_text", F.lit(placeholder)),
        "fixed_chars": F.length(F.regexp_replace("template_text", placeholder, "")),
        "texts": text_stats.scalar(),
        "tokens_per_char": usage.selectExpr(
            "try_divide(sum(tokens), sum(chars))"
        ).scalar(),
    }
    versions = (
        PromptRegistry(spark, source, output)
        .versions(prompt_name)
        .withColumns(measures)
    )
    return versions.join(usage, "prompt_version", "left").selectExpr(
        "prompt_version",
        "texts.count AS prompts",
        "prompts * fixed_chars + placeholders * texts.chars AS prompt_chars",
        "prompt_chars * tokens_per_char AS est_input_tokens",
        "prompts * tokens_per_reply AS est_output_tokens",
    )
