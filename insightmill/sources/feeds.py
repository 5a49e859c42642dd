"""Incremental reads that track the files added to an input table since a job last read it.

Timestamps cannot identify new rows, because a row may arrive long after its event time.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.sources import files
from insightmill.sources.readers import Source, is_path_based, read_table

# Include size and modification time so a file overwritten in place gets a new ID.
_FILE_ID_EXPR = """concat_ws(' ', _metadata.file_path, _metadata.file_size,
                     unix_micros(_metadata.file_modification_time))"""


class IncrementalLoad(NamedTuple):
    earlier: DataFrame
    new: DataFrame


class Feed:
    """The current snapshot of an input table (`rows`), with bookmarks for incremental reads."""

    def __init__(self, spark: SparkSession, source: Source, table: str, *columns: str):
        self.rows = read_table(spark, source, table, *columns)
        self._spark = spark
        self._has_files = is_path_based(source, table)

    def save_bookmark(self, path: str) -> None:
        """Write the table's current file IDs to a new directory at `path`."""
        if self._has_files:
            self._files().write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(path)

    def since(self, bookmark: str | None) -> IncrementalLoad | None:
        """Split rows into those added before and after `bookmark`, each scanning only its files.

        Return None if the bookmark is missing, the table is not path-based, or files have been
        deleted or overwritten. The caller must then fall back to a full load.
        """
        if not (
            bookmark
            and self._has_files
            and files.has_success_marker(self._spark, bookmark)
        ):
            return None
        bookmark_df = (
            self._spark.read.schema("file string").parquet(bookmark).toDF("known")
        )
        joined_df = self._files().join(
            bookmark_df, F.col("file") == F.col("known"), "full"
        )
        changes = joined_df.filter("file IS NULL OR known IS NULL").collect()
        if any(change.known for change in changes):
            return None
        is_new = F.expr(_FILE_ID_EXPR).isin([change.file for change in changes])
        return IncrementalLoad(self.rows.filter(~is_new), self.rows.filter(is_new))

    def _files(self) -> DataFrame:
        return self.rows.select(F.expr(_FILE_ID_EXPR).alias("file")).distinct()
