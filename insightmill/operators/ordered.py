"""Skew-resistant window operations that avoid processing a whole key in one task.

A standard window sorts all rows for a key in a single task. These operators split each key into
ordered slices, such as one-minute time buckets. Slices are processed in parallel, and only their
summaries are combined across the key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightmill.operators.relational import count_by
from insightmill.session import get_shuffle_partitions
from insightmill.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_BUCKETS_PER_PARTITION = 20
_MIN_HOT_KEY_ROWS = 1_000


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    slices: Sequence[Column],
    order: Sequence[Column | str],
    outputs: Mapping[str, str],
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add running aggregates over each key's rows up to and including the current one.

    Args:
        slices: Numeric expressions that are non-decreasing in `order`, from coarse to fine, such as
            hour and second. Each sort covers only the rows or sub-slices of one slice.
        outputs: Mapping from output column name to the input column to aggregate.
        combine: An aggregate function that can merge its own partial results: sum, min or max.
    """
    slice_cols = {
        f"{_SLICE_COLUMN}_{level}": slice_expr
        for level, slice_expr in enumerate(slices)
    }
    sliced = rows.withColumns(
        {**slice_cols, **{target: F.col(source) for target, source in outputs.items()}}
    )

    def accumulate(
        df: DataFrame, partition_cols: list[str], order_cols: Sequence, frame_end: int
    ) -> DataFrame:
        """Compute running aggregates per slice, seeded by an offset row for all earlier slices."""
        df = df.withColumn("_is_own", F.lit(True))
        if partition_cols:
            totals = df.groupBy(*key, *partition_cols).agg(
                *(combine(c).alias(c) for c in outputs)
            )
            offsets = accumulate(
                totals, partition_cols[:-1], partition_cols[-1:], frame_end=-1
            )
            # Most keys have a single slice, which needs no offset row.
            offsets = offsets.dropna(how="all", subset=list(outputs))
            df = df.unionByName(offsets, allowMissingColumns=True)
        running_window = (
            Window.partitionBy(*key, *partition_cols)
            .orderBy(F.asc_nulls_first("_is_own"), *order_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        accumulated = df.withColumns(
            {name: combine(name).over(running_window) for name in outputs}
        )
        return accumulated.filter("_is_own").drop("_is_own")

    return accumulate(sliced, list(slice_cols), order, frame_end=0).drop(*slice_cols)


def build_hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column:
    """Eagerly count `rows` and return a predicate matching hot keys that are worth slicing.

    Rows are counted per hash bucket, so the collected result stays small at any key cardinality.
    All keys in a bucket with over twice the average row count match. Any other key has few rows,
    or at most a tenth as many as an average shuffle partition.
    """
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*key), F.lit(num_buckets))
    counts = dict(count_by(rows, bucket).collect())
    threshold = max(_MIN_HOT_KEY_ROWS, 2 * sum(counts.values()) / num_buckets)
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > threshold]
    )


def with_previous(
    rows: DataFrame,
    key: Sequence[str],
    slice_no: Column | None,
    order: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row; null for its first row.

    A lag within each slice resolves most rows. A second window over the slice boundary rows then
    links the first row of each slice to the last row of the preceding slice.

    Keys without skew need no `slice_no`. They are fully sorted in one shuffle, with ties in
    `order` broken by `columns` so that duplicate rows are adjacent.
    """
    if slice_no is None:
        key_window = Window.partitionBy(*key).orderBy(order, *columns)
        previous = F.struct(
            *(F.lag(name).over(key_window).alias(name) for name in columns)
        )
        return rows.withColumn(
            "previous", F.when(F.row_number().over(key_window) > 1, previous)
        )
    current = F.struct(*columns)
    slice_window = Window.partitionBy(*key, _SLICE_COLUMN).orderBy(order)
    is_interior = (
        F.lag(order).over(slice_window).isNotNull()
        & F.lead(order).over(slice_window).isNotNull()
    )
    boundary_window = Window.partitionBy(*key, "_inner_slice").orderBy(order)
    return (
        rows.withColumn(_SLICE_COLUMN, slice_no)
        .withColumn("previous", F.lag(current).over(slice_window))
        .withColumn("_inner_slice", F.when(is_interior, F.col(_SLICE_COLUMN)))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current).over(boundary_window))
        )
        .drop(_SLICE_COLUMN, "_inner_slice")
    )


def with_row_number(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], output: str
) -> DataFrame:
    """Add a 1-based row number per key, for an `order` that has no natural slices.

    Range partitions serve as the slices. They are materialized because range boundaries are
    sampled and could otherwise differ between evaluations.
    """
    partitioned = rows.repartitionByRange(*key, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges").withColumn("_one", F.lit(1))
    return with_running_aggregates(
        materialized, key, [F.col("_range")], order, {output: "_one"}
    ).drop("_range", "_one")
