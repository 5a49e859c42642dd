"""Intermediate tables written to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from insightmill.session import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor reaches"
            )
        root = f"file://{_get_local_temp_dir().name}"
    app_id = spark.sparkContext.applicationId
    return f"{root.rstrip('/')}/insightmill-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a scratch table and read them back, so they are computed only once.

    Spark recomputes a plan on every use and after executor loss. That is unsafe for model calls,
    which are billed and non-deterministic, and wasteful for long lineages.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for shared storage. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(
        prefix="insightmill-", ignore_cleanup_errors=True
    )
