"""Parse raw model replies into columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightmill.functions.insights import (
    improvement_hint,
    parse_insight,
    parse_insight_strict,
    parse_sentiment,
    parse_topics,
)


def insight_fields(
    df: DataFrame, reply_col: str = "insight", skip_mistyped: bool = False
) -> DataFrame:
    """Parse `reply_col` with `parse_insight` and add sentiment, topics, has_feedback and summary."""
    parsed = parse_insight(reply_col, skip_mistyped)
    return with_column_no_pushdown(df, "_parsed", parsed).select(
        *df.columns, "_parsed.*"
    )


def with_sentiment(df: DataFrame, reply_col: str = "insight") -> DataFrame:
    """Add only the `sentiment` column of `insight_fields`."""
    return with_column_no_pushdown(df, "sentiment", parse_sentiment(reply_col))


def with_topics(df: DataFrame, reply_col: str = "insight") -> DataFrame:
    """Add only the `topics` column of `insight_fields`."""
    return with_column_no_pushdown(df, "topics", parse_topics(reply_col))


def with_strict_insight(df: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Add `parsed`, the result of strictly parsing `reply_col`; null if parsing fails."""
    return with_column_no_pushdown(df, "parsed", parse_insight_strict(reply_col))


def with_hint(insights: DataFrame) -> DataFrame:
    """Replace the raw reply with `hint`, its normalized improvement hint, or null."""
    hint = improvement_hint(F.col("has_feedback"), F.col("summary"))
    passthrough_cols = [name for name in insights.columns if name != "insight"]
    return with_column_no_pushdown(insight_fields(insights), "hint", hint).select(
        *passthrough_cols, "hint"
    )


def explode_topics(df: DataFrame) -> DataFrame:
    """Explode `topics` into one row per `topic`, dropping rows with a null or empty array."""
    return df.withColumn("topic", F.explode("topics"))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row even if a downstream filter references it.

    Predicate pushdown inlines a regular column's expression into each filter that uses it. A
    generator's output cannot be inlined, while filters on other columns are still pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
