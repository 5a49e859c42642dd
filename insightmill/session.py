"""Spark session helpers with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_BYTES_PER_TASK = 64 * 1024 * 1024
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column operation dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "insightmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to the task slot count in local mode.

    Spark's own default is too high for a single machine.
    """
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return get_task_slots(spark)
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_partition_count(spark: SparkSession, memory_bytes: float) -> int:
    """Estimate the partition count for `memory_bytes` of data, given a fixed budget per task.

    The result never equals the configured shuffle partition count. After a groupBy on the same
    key, Spark drops a repartition to that count as redundant, then coalesces partitions based on
    shuffle size alone.
    """
    num_tasks = max(get_shuffle_partitions(spark), ceil(memory_bytes / _BYTES_PER_TASK))
    return (
        num_tasks + 1
        if num_tasks == int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        else num_tasks
    )
