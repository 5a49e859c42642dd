"""Jobs that maintain the golden set: the hand-labelled reviews used to evaluate prompts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import is_known_sentiment, sanitize_sentiment
from insightmill.functions.text import text_digest, text_preview
from insightmill.operators.evaluation import build_eval_records, with_record_count
from insightmill.operators.joins import salted_join
from insightmill.operators.relational import aggregate, latest_per_key, top_n_per_group
from insightmill.operators.replies import with_sentiment
from insightmill.operators.verdicts import get_latest_verdicts, filter_scored_verdicts
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import SENTIMENT_JUDGE, TOPICS


def golden_eval_records(
    spark: SparkSession, source: Source, *, output: Warehouse | None = None
) -> DataFrame:
    """Convert labelled reviews to records of inputs and expectations, with a total record count.

    Overwrites `evaluation_records`.
    """
    output = output or Warehouse.scratch(spark)
    records = build_eval_records(read_table(spark, source, "golden_reviews"))
    return with_record_count(output.table("evaluation_records").replace(records))


def golden_set_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report blank text, invalid labels, duplicates and label conflicts per golden example."""
    golden = read_table(spark, source, "golden_reviews").withColumn(
        "digest", text_digest("review")
    )
    # The intersection drops null, duplicate and unknown topics, so a valid array keeps its size.
    valid_topic_count = F.size(
        F.array_intersect("expected_topics", F.lit(list(TOPICS)))
    )
    row_checks = {
        "blank_review": F.isnull("review")
        | (F.btrim("review", F.lit(" \t\r\n")) == ""),
        "bad_sentiment": ~is_known_sentiment("expected_sentiment"),
        "bad_topics": F.isnull("expected_topics")
        | (valid_topic_count < F.expr("greatest(size(expected_topics), 1)")),
    }
    duplicates = aggregate(
        golden,
        ["digest"],
        "count(*) > 1 AS repeated_text",
        "min(expected_sentiment) != max(expected_sentiment) AS conflicting_sentiment",
    ).filter("repeated_text")
    flags = salted_join(
        golden.withColumns(row_checks), duplicates, ["digest"], ["example_id"]
    )
    check_cols = [*row_checks, "repeated_text", "conflicting_sentiment"]
    return (
        flags.unpivot("example_id", check_cols, "problem", "found")
        .filter("found")
        .drop("found")
    )


def golden_candidate_sample(
    spark: SparkSession, source: Source, *, per_stratum: int = 30
) -> DataFrame:
    """Sample unlabelled production reviews for annotation, stratified by predicted sentiment.

    Reviews are ranked by text digest, so the sample is deterministic and unbiased by duplicates.
    """
    columns = ("review_id", "review", "insight", "processed_at")
    insights = read_table(spark, source, "review_insights", *columns).filter(
        "review != ''"
    )
    labelled = read_table(spark, source, "golden_reviews", "review").distinct()
    deduped = latest_per_key(insights, ["review"], ["processed_at", "review_id"])
    stratum = sanitize_sentiment("sentiment")
    candidates = with_sentiment(deduped.join(labelled, "review", "left_anti")).select(
        stratum.alias("stratum"),
        text_digest("review").alias("digest"),
        "review_id",
        "review",
    )
    sample = top_n_per_group(
        candidates, ["stratum"], ["digest"], per_stratum, "pick_no"
    )
    return sample.select("stratum", "pick_no", "review_id", "review")


def hard_examples(
    spark: SparkSession,
    source: Source,
    *,
    judge: str = SENTIMENT_JUDGE,
    min_scored: int = 3
) -> DataFrame:
    """Find golden examples where most outputs fail, which may indicate prompt or label issues."""
    verdicts = read_table(spark, source, "verdicts").filter(F.col("judge") == judge)
    outputs = read_table(
        spark, source, "eval_outputs", "output_id", "run_id", "example_id"
    )
    counts_by_run = aggregate(
        filter_scored_verdicts(get_latest_verdicts(verdicts)).join(
            outputs, "output_id"
        ),
        ["example_id", "run_id"],
        "count(*) AS scored",
        "count_if(NOT passed) AS failures",
    )
    failing_examples = aggregate(
        counts_by_run,
        ["example_id"],
        "sum(scored) AS scored",
        "sum(failures) AS failures",
        "sum(failures) / sum(scored) AS failure_rate",
        "count_if(failures > 0) AS failed_runs",
    ).filter((F.col("scored") >= min_scored) & F.expr("2 * failures > scored"))
    return failing_examples.join(
        read_table(spark, source, "golden_reviews"), "example_id"
    ).select(
        *failing_examples.columns,
        "expected_sentiment",
        text_preview("review").alias("preview")
    )
