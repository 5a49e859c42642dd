"""Helpers for reading corpus tables, building document keys and selecting the holdout fold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from a folder of Parquet tables."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def document_key() -> Column:
    """Return a composite key of id and text hash, usable even when ids are null or duplicated.

    The hash is nullable to match its stored schema, so joins on the key need no cast or extra
    shuffle.
    """
    return F.struct(
        "doc_id", F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash")
    )


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `folds`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)


def unique_column_name(df: DataFrame, wanted: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while wanted in existing_names:
        wanted += "_"
    return wanted
