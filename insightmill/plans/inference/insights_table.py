"""The shared insights table: written by batch, daily, streaming and repair jobs; read by reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.operators.joins import join_dimension
from insightmill.sources import Source, Warehouse, read_table
from insightmill.sources.schemas import COLUMNS
from insightmill.sources.tables import Table

INSIGHTS_TABLE = "review_insights"


def to_storage_schema(insights: DataFrame) -> DataFrame:
    """Select the schema columns plus the source delivery's `ingested_at` (null if unknown)."""
    has_ingested_at = "ingested_at" in insights.columns
    ingested_at = (
        F.col("ingested_at") if has_ingested_at else F.lit(None).cast("timestamp_ntz")
    )
    return insights.select(*COLUMNS[INSIGHTS_TABLE], ingested_at.alias("ingested_at"))


def get_or_seed_insights_table(source: Source, output: Warehouse) -> Table:
    """Return the warehouse's insights table, seeding it from `source` if it does not exist."""
    table = output.table(INSIGHTS_TABLE)
    if not table.exists():
        table.replace(
            to_storage_schema(read_table(output.spark, source, INSIGHTS_TABLE))
        )
    return table


def upsert_insights(table: Table, insights: DataFrame) -> None:
    """Atomically upsert `insights`, replacing all stored rows with a matching `review_id`.

    Rewrites the table, so readers do not need to merge on read or filter out superseded rows.
    """
    if insights.isEmpty():
        return
    upsert_keys = insights.select("review_id", F.lit(True).alias("redone"))
    flagged = join_dimension(
        table.read(), upsert_keys, ["review_id"], ["processed_at"], "left"
    )
    table.replace(
        to_storage_schema(flagged.filter("redone IS NULL")).union(
            to_storage_schema(insights)
        )
    )
