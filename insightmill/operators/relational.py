"""Relational helpers shared across jobs."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightmill.functions.ratios import percent


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order`. Tied rows must be identical.

    Uses an aggregate instead of a window to limit skew: with partial aggregation, a hot key
    shuffles only one row per task.
    """
    sort_key = f"({', '.join(order)})"
    value_cols = [name for name in df.columns if name not in key]
    return df.groupBy(*key).agg(
        *(F.expr(f"max_by({name}, {sort_key}) AS {name}") for name in value_cols)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit in each task before the shuffle, so no task receives an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def share_of_total(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `pct`: each row's `cnt` as a percentage of the total, overall or `within` its group."""
    if within:
        total = F.sum("cnt").over(Window.partitionBy(*within))
    else:
        total = counts.agg(F.sum("cnt")).scalar()
    return counts.withColumn("pct", percent("cnt", total))


def count_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the row count of each group as `cnt`."""
    return df.groupBy(*group_cols).agg(F.expr("count(*) AS cnt"))


def aggregate(
    df: DataFrame, group_cols: Sequence[Column | str], *agg_exprs: str
) -> DataFrame:
    """Group `df` by `group_cols` and compute `agg_exprs`, each an aliased SQL aggregate."""
    return df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def sort_by_count(counts: DataFrame, label: str) -> DataFrame:
    """Sort by `cnt` descending, breaking ties by `label` for a deterministic order."""
    return counts.orderBy(F.desc("cnt"), label)


def limit_rows(
    df: DataFrame, max_rows: int | None, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Return up to `max_rows` rows, or all if None. Pass `order` for a deterministic result."""
    if max_rows is None:
        return df
    return (df.orderBy(*order) if order else df).limit(max_rows)


def filter_from_min(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """Keep rows where `column` is at least its minimum in `reference_df`; none if that is empty.

    On a date or integer column the filter prunes Parquet row groups, so only recent history is
    scanned. Spark cannot prune on a TIMESTAMP_NTZ column; store a date column alongside it instead.
    """
    return df.filter(F.col(column) >= reference_df.agg(F.min(column)).scalar())


def expand_variants(df: DataFrame, variants: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Repeat every row once per variant, adding the variant's values or columns under its keys."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return df.select("*", F.inline(F.array(*structs)))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literal records, built in the JVM."""
    return expand_variants(spark.range(1, numPartitions=1).select(), records)
