"""Atomic overwrites and appends for Parquet tables, safe against failed or retried runs.

A plain overwrite deletes the old files before the new ones exist, and a retried append duplicates
rows. Instead, each write goes to its own numbered subdirectory and is committed only once Spark
writes the `_SUCCESS` marker:

    review_insights/00000001-all/             overwrite; supersedes all earlier commits
    review_insights/00000002-more-batch-7/    append; "batch-7" is never committed twice

This module never deletes files. Concurrent writers to a table are not supported.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from insightmill.sources import files

_COMMIT_FOLDER_PATTERN = re.compile(r"(\d{8})-(all|more)(?:-([\w.-]+))?")
_MOST_UNMERGED_WRITES = 50


class _Commit(NamedTuple):
    folder: str
    number: int
    replaces: bool
    batch: str | None


class Table:
    """A Parquet table with atomic overwrite and append.

    If `catalog_name` (`schema.table`) is set, the current snapshot is published as a view under
    that name.
    """

    _query = "SELECT * FROM {stored}"

    def __init__(self, spark: SparkSession, path: str, catalog_name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.catalog_name = catalog_name
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return any(self._finished())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if not (paths := self.folders()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.spark.read.load(paths, "parquet", self._schema)

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(df, "all", batch)

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append `df` and return the written rows.

        If `batch` is already committed, return its stored rows without evaluating `df`.
        """
        return self._write(df, "more", batch)

    def last_batch(self) -> str | None:
        return next((commit.batch for commit in self._finished() if commit.batch), None)

    def folders(self) -> list[str]:
        """Return the current snapshot's directories, oldest first. All others are unused."""
        paths = []
        for commit in self._finished():
            paths.append(commit.folder)
            if commit.replaces:
                break
        return paths[::-1]

    def _write(self, df: DataFrame, kind: str, batch: str | None) -> DataFrame:
        writes = self._writes()
        name = f"{1 + (writes[0].number if writes else 0):08d}-{kind}{f'-{batch}' if batch else ''}"
        if not _COMMIT_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(f"{batch!r} cannot be part of a folder name")
        attempt_dirs = (
            write.folder for write in writes if batch and write.batch == batch
        )
        commit_dir = next(
            (
                path
                for path in attempt_dirs
                if files.has_success_marker(self.spark, path)
            ),
            None,
        )
        if not commit_dir:
            commit_dir, self._schema = f"{self.path}/{name}", df.schema
            df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(commit_dir)
        if self.catalog_name:
            self._publish()
        return self.spark.read.load(commit_dir, "parquet", self._schema)

    def _writes(self) -> list[_Commit]:
        """Return all writes, committed or not, newest first, using a single directory listing."""
        matches = filter(
            None,
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                files.list_directory(self.spark, self.path),
            ),
        )
        return [
            _Commit(f"{self.path}/{m[0]}", int(m[1]), m[2] == "all", m[3])
            for m in matches
        ][::-1]

    def _finished(self) -> Iterator[_Commit]:
        return (
            write
            for write in self._writes()
            if files.has_success_marker(self.spark, write.folder)
        )

    def _publish(self) -> None:
        """Point the catalog view at the current snapshot, creating its schema if needed."""
        schema = self.catalog_name.rpartition(".")[0]
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)", {"schema": schema}
        )
        dir_names = ",".join(path.rpartition("/")[2] for path in self.folders())
        path_glob = _quote_identifier(
            f"{files.qualify_path(self.spark, self.path)}/{{{dir_names}}}"
        )
        view = ".".join(map(_quote_identifier, self.catalog_name.split(".")))
        # Use ALTER for an existing view, because CREATE OR REPLACE briefly drops it.
        ddl = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(view)
            else "CREATE VIEW IF NOT EXISTS"
        )
        self.spark.sql(
            f"{ddl} {view} AS " + self._query.format(stored=f"parquet.{path_glob}")
        )


class MergeOnReadTable(Table):
    """A table of appended change records, merged at read time by a `query` over `{stored}`.

    Upsert cost scales with the size of the change rather than the table. Once enough commits
    accumulate, the table is compacted by overwriting it with the merged rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, catalog_name: str | None, query: str
    ):
        super().__init__(spark, path, catalog_name)
        self._query = query

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the merged snapshot. `key_filter` can drop unneeded keys before the merge."""
        return self.spark.sql(self._query, stored=key_filter(super().read()))

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        written_df = super().append(df, batch)
        if len(self.folders()) > _MOST_UNMERGED_WRITES:
            self.replace(self.read())
        return written_df


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
