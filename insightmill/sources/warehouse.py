"""Storage for job output tables and exports."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from insightmill.sources import files
from insightmill.sources.day_log import DatePartitionedLog
from insightmill.sources.readers import Inputs, Source
from insightmill.sources.schemas import COLUMNS
from insightmill.sources.scratch import scratch_path
from insightmill.sources.tables import MergeOnReadTable, Table

_SCRATCH_SCHEMA = "insightmill_scratch"


@dataclass(frozen=True)
class Warehouse:
    """A directory of output tables.

    If `schema` is set, each table is also published to the catalog as `<schema>.<table>`. The
    schema is created on write if it does not exist.
    """

    spark: SparkSession
    root: str
    schema: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, published: bool = False) -> "Warehouse":
        """Create an empty warehouse in the checkpoint directory, the default output for jobs."""
        return cls(
            spark,
            scratch_path(spark, "warehouse"),
            _SCRATCH_SCHEMA if published else None,
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name), self._catalog_name(name))

    def keyed_table(
        self, name: str, key: Sequence[str], precedence: Sequence[str]
    ) -> MergeOnReadTable:
        """Return an upsert table that keeps the row with the highest `precedence` per key."""
        latest_expr = f"max_by(struct(*), ({', '.join(precedence)})) AS latest"
        query = f"SELECT latest.* FROM (SELECT {latest_expr} FROM {{stored}} GROUP BY {', '.join(key)})"
        return MergeOnReadTable(
            self.spark, self.path(name), self._catalog_name(name), query
        )

    def counter_table(
        self,
        name: str,
        key: Sequence[str],
        sums: Sequence[str],
        maxima: Sequence[str] = (),
    ) -> MergeOnReadTable:
        """Return a table that sums signed deltas per key, omitting keys whose sums are all zero."""
        agg_exprs = [f"sum({col}) AS {col}" for col in sums]
        agg_exprs += [f"max({col}) AS {col}" for col in maxima]
        agg_query = (
            f"SELECT {', '.join([*key, *agg_exprs])} FROM {{stored}} GROUP BY ALL"
        )
        query = f"SELECT * FROM ({agg_query}) WHERE {' OR '.join(f'{col} != 0' for col in sums)}"
        return MergeOnReadTable(
            self.spark, self.path(name), self._catalog_name(name), query
        )

    def day_log(self, name: str, key: Sequence[str]) -> DatePartitionedLog:
        return DatePartitionedLog(self.spark, self.path(name), key)

    def export_json(self, name: str, df: DataFrame) -> DataFrame:
        """Export `df` as UTF-8 JSON Lines, replacing the plain directory `name`, and read it back.

        Data is written to a staging directory that is renamed on completion. The previous export
        is kept alongside it as a backup.
        """
        export_dir = self.path(name)
        run_id = uuid.uuid4().hex
        df.write.json(f"{export_dir}.new-{run_id}", ignoreNullFields=False)
        if files.exists(self.spark, export_dir):
            files.rename(self.spark, export_dir, f"{export_dir}.before-{run_id}")
        files.rename(self.spark, f"{export_dir}.new-{run_id}", export_dir)
        return self.spark.read.json(export_dir, df.schema)

    def over(self, source: Source | None = None) -> Inputs:
        """Return inputs that prefer this warehouse's tables and fall back to `source`."""
        fallback = source if isinstance(source, Inputs) else Inputs(source)
        overrides = {
            name: self.path(name) for name in COLUMNS if self.table(name).exists()
        }
        return Inputs(fallback.folder, {**fallback.tables, **overrides})

    def supplies(self, source: Source, table: str) -> bool:
        """Return whether `source` reads `table` from this warehouse."""
        return isinstance(source, Inputs) and source.tables.get(table) == self.path(
            table
        )

    def path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}"

    def _catalog_name(self, name: str) -> str | None:
        return f"{self.schema}.{name}" if self.schema else None
