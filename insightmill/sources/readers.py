"""Batch and streaming readers for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from insightmill.sources import files
from insightmill.sources.schemas import conform_to_schema, get_schema_ddl, with_defaults
from insightmill.sources.tables import Table


@dataclass(frozen=True)
class Inputs:
    """Input table locations.

    A table resolves to `<folder>/<table>.parquet` unless `tables` maps it to a DataFrame, a path
    (any string containing a slash) or a catalog table name.
    """

    folder: str | PathLike | None = None
    tables: Mapping[str, str | DataFrame] = field(default_factory=dict)

    def locate(self, table: str) -> str | DataFrame:
        if table in self.tables:
            return self.tables[table]
        if self.folder is None:
            raise LookupError(f"no location was given for the table {table}")
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"


Source = str | PathLike | Inputs


def read_table(
    spark: SparkSession, source: Source, table: str, *columns: str
) -> DataFrame:
    """Read `columns` (default: all declared) from an input table, validating names and types."""
    location = _as_inputs(source).locate(table)
    if isinstance(location, DataFrame):
        df = location
    elif "/" not in location:
        df = spark.table(location)
    elif not location.endswith(".parquet") and Table(spark, location).exists():
        df = Table(spark, location).read()
    else:
        df = spark.read.parquet(location)
    return conform_to_schema(df, table, columns)


def read_stream(
    spark: SparkSession, source: Source, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    path = _as_inputs(source).locate(table)
    if isinstance(path, DataFrame):
        return conform_to_schema(path, table)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if "/" not in path:
        return conform_to_schema(reader.table(path), table)
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so wrap a single file in a glob.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    elif Table(spark, path).exists():
        raise ValueError(
            f"{path} is a warehouse table; a stream needs a plain folder of files"
        )
    return with_defaults(reader.schema(get_schema_ddl(table)).parquet(path), table)


def is_path_based(source: Source, table: str) -> bool:
    """Return whether `table` resolves to a path rather than a DataFrame or catalog table."""
    location = _as_inputs(source).locate(table)
    return isinstance(location, str) and "/" in location


def _as_inputs(source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else Inputs(source)
