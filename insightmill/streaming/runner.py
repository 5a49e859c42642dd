"""Run checkpointed Structured Streaming queries with a `foreachBatch` sink."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from insightmill.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from insightmill.sources import files
from insightmill.sources.tables import Table

_EMPTY_BATCH_NAME = "empty"
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch, which limits the work lost on failure.
        every: Trigger interval, such as "1 minute". If None, process the available data and stop.
    """

    files_per_batch: int = 1000
    every: str | None = None


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    table: Table,
    pace: Pace,
) -> None:
    """Call `write_batch(batch_df, batch_name)` for each micro-batch until the query terminates.

    The checkpoint is stored under `table`, the stream's main output. A replayed micro-batch keeps
    its name. A stream that has never had input writes one empty batch to create its tables.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{table.path}/_checkpoint"
    started_ids = _list_checkpoint_batch_ids(spark, checkpoint_path, "offsets")
    if not started_ids and table.last_batch() not in (None, _EMPTY_BATCH_NAME):
        # Batch IDs would restart from zero, and new rows would be skipped as already written.
        raise RuntimeError(
            f"{checkpoint_path} is gone; restore it or write to a new warehouse"
        )
    uncommitted_ids = started_ids - _list_checkpoint_batch_ids(
        spark, checkpoint_path, "commits"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in uncommitted_ids:
            # Force evaluation to update streaming state, as `write_batch` may skip a replayed batch.
            batch_df.write.format("noop").mode("append").save()
        write_batch(batch_df, f"batch-{batch_id}")

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    with _override_shuffle_partitions(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not _list_checkpoint_batch_ids(spark, checkpoint_path, "commits"):
        write_batch(spark.createDataFrame([], stream_df.schema), _EMPTY_BATCH_NAME)


def _list_checkpoint_batch_ids(
    spark: SparkSession, checkpoint_path: str, log_name: str
) -> set[int]:
    """Return the batch IDs in a checkpoint's "offsets" (started) or "commits" (completed) log."""
    return {
        int(name)
        for name in files.list_directory(spark, f"{checkpoint_path}/{log_name}")
        if name.isdigit()
    }


@contextmanager
def _override_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the shuffle partition count, if unset, while a new query copies the config.

    Unlike batch jobs, stateful streams cannot adapt their partition count at runtime.
    """
    with _STREAM_START_LOCK:
        is_unset = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
