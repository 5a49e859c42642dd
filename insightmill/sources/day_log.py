"""Streaming state, partitioned by date so each micro-batch reads only the dates it needs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from insightmill.sources import files


@dataclass(frozen=True)
class DatePartitionedLog:
    """A plain Parquet directory, partitioned by `day` and deduplicated on `key`.

    Rows with the same key must have the same day. Only the requested partitions are listed and
    read, so the cost of a batch does not grow with the log's history.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]

    def read(
        self, days: Iterable[date], like: DataFrame, batch: str | None = None
    ) -> DataFrame:
        """Read the rows for `days` with the schema of `like`, optionally filtered to `batch`."""
        stored_df = self._stored(days, like)
        filtered_df = stored_df.filter(F.col("batch") == batch) if batch else stored_df
        return filtered_df.select(*like.columns).dropDuplicates(list(self.key))

    def unseen(self, df: DataFrame, days: Iterable[date]) -> DataFrame:
        """Return one row per key not yet in the log. `days` must cover the dates in `df`."""
        logged_keys_df = self._stored(days, df).select(*self.key)
        new_df = df.dropDuplicates(list(self.key)).join(
            logged_keys_df, list(self.key), "left_anti"
        )
        return new_df.select(*df.columns)

    def add(self, df: DataFrame, days: Iterable[date], batch: str) -> None:
        """Append rows with new keys. A retried batch writes only the rows still missing."""
        new_df = self.unseen(df, days).withColumn("batch", F.lit(batch))
        new_df.hint("rebalance", "day").write.parquet(
            self.path, "append", partitionBy="day"
        )

    def last_day(self) -> date | None:
        """Return the latest partition date, if any, using a single directory listing."""
        parts = (
            name.partition("=") for name in files.list_directory(self.spark, self.path)
        )
        return max(
            (date.fromisoformat(day) for key, _, day in parts if key == "day"),
            default=None,
        )

    def _stored(self, days: Iterable[date], like: DataFrame) -> DataFrame:
        """Read the raw rows for `days`. Retrying an interrupted append can leave duplicates."""
        schema = StructType(list(like.schema)).add("batch", "string")
        log_exists = files.exists(self.spark, self.path)
        candidate_paths = (
            (f"{self.path}/day={day}" for day in days) if log_exists else ()
        )
        if not (
            paths := [
                path for path in candidate_paths if files.exists(self.spark, path)
            ]
        ):
            return like.withColumn("batch", F.lit("")).limit(0)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct values of the `day` column to the driver."""
    return {day for (day,) in df.select("day").distinct().collect()}
