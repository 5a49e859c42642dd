"""Parse raw model responses into typed rows and report parse failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.insights import (
    nested_insight,
    parse_insight,
    first_schema_error,
)
from insightmill.functions.json_text import is_json, to_json_with_nulls
from insightmill.operators.relational import count_by
from insightmill.operators.replies import (
    insight_fields,
    with_column_no_pushdown,
    with_strict_insight,
)
from insightmill.operators.reviews import get_latest_insights
from insightmill.sources import Source, Warehouse, materialize, read_table
from insightmill.vocabulary import TOPICS


class InvalidReplyError(ValueError):
    """Raised when a stored response is not standard JSON and `fail_on_invalid` is set."""


def parse_insights(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every stored response into typed columns; unparseable values become null.

    To recover as much as possible, a mistyped value does not override an earlier value for the
    same key.
    """
    return insight_fields(_read_replies(spark, source), skip_mistyped=True).drop(
        "insight"
    )


def parse_json_strict(
    spark: SparkSession,
    source: Source,
    *,
    fail_on_invalid: bool = False,
    output: Warehouse | None = None,
) -> DataFrame:
    """Parse responses as strict JSON and assign each a parse status.

    Overwrites the `invalid_replies` quarantine table with invalid responses and their raw text.
    With `fail_on_invalid`, the job then fails if any were found.
    """
    output = output or Warehouse.scratch(spark)
    status = (
        F.when(F.isnotnull("parsed"), "parsed")
        .when(F.isnull("insight"), "no_reply")
        .when(is_json("insight"), "not_object")
        .otherwise("invalid")
    )
    responses = with_strict_insight(_read_replies(spark, source).distinct(), "insight")
    parse_results = responses.withColumn("status", status).selectExpr(
        "review_id",
        "processed_at",
        "status",
        "parsed.sentiment",
        "parsed.summary",
        "if(status = 'invalid', insight, NULL) AS insight",
    )
    parse_results = materialize(parse_results, "checked")
    quarantine = output.table("invalid_replies")
    invalid = quarantine.replace(
        parse_results.filter("status = 'invalid'").select(
            "review_id", "processed_at", "insight"
        )
    )
    if fail_on_invalid and not invalid.isEmpty():
        raise InvalidReplyError(
            f"{invalid.count()} replies are not JSON; see {quarantine.path}"
        )
    return parse_results.drop("insight")


def export_insights_json(
    spark: SparkSession, source: Source, *, output: Warehouse | None = None
) -> DataFrame:
    """Export the latest insight per review as normalized, readable JSON.

    Overwrites the `insights_json` folder with plain UTF-8 JSON Lines (review_id and insight) and
    returns the exported rows. Reviews whose response has no sentiment are excluded.
    """
    output = output or Warehouse.scratch(spark)
    latest = get_latest_insights(_read_replies(spark, source))
    insights = (
        with_column_no_pushdown(latest, "parsed", parse_insight("insight"))
        .filter("parsed.sentiment IS NOT NULL")
        .select("review_id", nested_insight(F.col("parsed")).alias("insight"))
    )
    exported = output.export_json("insights_json", insights)
    return exported.select(
        "review_id", to_json_with_nulls("insight").alias("insight_json")
    )


def reply_defect_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the count and share of each response defect type per prompt version."""
    responses = read_table(
        spark, source, "review_insights", "prompt_version", "insight"
    )
    unknown_topics = F.array_except("parsed.topics", F.lit(list(TOPICS)))
    defect = F.coalesce(
        F.when(F.isnull("insight"), "no_reply").when(
            F.col("insight").startswith("```"), "fenced"
        ),
        first_schema_error(F.col("parsed")),
        F.when(
            (F.size("parsed.topics") == 0) | (F.size(unknown_topics) > 0),
            "off_list_topics",
        ),
        F.lit("none"),
    )
    parse_results = with_strict_insight(responses, "insight")
    counts = count_by(parse_results, "prompt_version", defect.alias("defect"))
    return counts.selectExpr(
        "*", "cnt / sum(cnt) OVER (PARTITION BY prompt_version) AS share"
    )


def _read_replies(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(
        spark, source, "review_insights", "review_id", "processed_at", "insight"
    )
