"""Resumable batch inference that persists the results of paid model calls after each batch."""

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.models.chat import Model
from insightmill.operators.joins import salted_join
from insightmill.operators.relational import count_by
from insightmill.session import get_shuffle_partitions, get_task_slots
from insightmill.sources import files
from insightmill.sources.scratch import materialize, scratch_path

_REQUEST_COLUMN = "_request"
# About an hour of work per concurrency slot, at one to two seconds per call.
_BATCH_ROWS_PER_CONCURRENT_CALL = 2_000
_BATCH_ROWS_PER_UNTHROTTLED_TASK = 50_000


def in_waves(
    rows: DataFrame, model: Model, calls_per_row: int = 1
) -> Iterator[DataFrame]:
    """Split pending rows into sequential batches of at most `model.rows_per_wave` calls.

    An interruption or executor failure loses at most one batch of paid calls, and task size stays
    bounded as the table grows. Input that fits in one batch is yielded unchanged. Larger input is
    staged to Parquet once, without a shuffle, and each batch reads a subset of the files.
    """
    spark = rows.sparkSession
    batch_size = get_batch_size(spark, model) // calls_per_row
    if rows.count() <= batch_size:
        yield rows
        return
    path = scratch_path(spark, "waves")
    reader = spark.read.schema(rows.schema)
    rows.write.option("maxRecordsPerFile", batch_size).parquet(path)
    batch_files, remaining_capacity = [], batch_size
    for name, row_count in sorted(
        count_by(reader.parquet(path), "_metadata.file_name").collect()
    ):
        if row_count > remaining_capacity:
            yield reader.parquet(*batch_files)
            batch_files, remaining_capacity = [], batch_size
        batch_files.append(f"{path}/{name}")
        remaining_capacity -= row_count
    yield reader.parquet(*batch_files)


def infer_in_batches(
    rows: DataFrame,
    request: Sequence[Column],
    model: Model,
    answer: Callable[[DataFrame], DataFrame],
    calls_per_row: int = 1,
) -> DataFrame:
    """Apply `answer` in batches to add the model's output columns for each row's `request`.

    Each batch is persisted before the next starts, so reading the result never calls the model. If
    the model has a journal, batches are checkpointed there, and requests completed by an earlier,
    interrupted run are not resent, even if other input rows have changed. Except when resuming
    such a run, `answer` may first expand each row into `calls_per_row` rows.
    """
    spark, journal = rows.sparkSession, model.journal
    pending, cached = rows, None
    if journal:
        settings = F.lit(repr((model.name, model.temperature, model.response_format)))
        digest = F.unhex(F.sha2(F.concat_ws("\0", settings, *request), 256))
    if journal and journal.earlier_waves:
        pending = rows.withColumn(_REQUEST_COLUMN, digest)
        response_schema = answer(pending).drop(*rows.columns).schema
        checkpoint = spark.read.schema(response_schema).parquet(*journal.earlier_waves)
        cached, pending = _split_cached_requests(pending, checkpoint)
    batch_paths = []
    for batch in in_waves(pending, model, calls_per_row):
        path = (
            f"{journal.folder}/{uuid.uuid4().hex}"
            if journal
            else scratch_path(spark, "wave")
        )
        responses = (
            answer(batch).withColumn(_REQUEST_COLUMN, digest)
            if journal
            else answer(batch)
        )
        responses.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(path)
        batch_paths.append(path)
    results = spark.read.schema(responses.schema).parquet(*batch_paths)
    return (results if cached is None else results.unionByName(cached)).drop(
        _REQUEST_COLUMN
    )


def get_batch_size(spark: SparkSession, model: Model) -> int:
    """Return the maximum number of calls to make before persisting their responses."""
    if model.rows_per_wave:
        return model.rows_per_wave
    if model.max_in_flight:
        return _BATCH_ROWS_PER_CONCURRENT_CALL * model.max_in_flight
    return _BATCH_ROWS_PER_UNTHROTTLED_TASK * get_unthrottled_task_count(spark)


def get_unthrottled_task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, allowing for autoscaling on demand."""
    return max(get_task_slots(spark), get_shuffle_partitions(spark))


def _split_cached_requests(
    pending: DataFrame, cache: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `pending` into cache hits, with their stored responses, and cache misses."""
    lookup = cache.dropDuplicates([_REQUEST_COLUMN]).withColumn("_known", F.lit(True))
    joined = salted_join(
        materialize(pending, "pending"), lookup, [_REQUEST_COLUMN], spread_by=()
    )
    joined = materialize(joined, "resumed")
    cache_misses = joined.filter("_known IS NULL").select(*pending.columns)
    return joined.filter("_known").drop("_known"), cache_misses
