"""Jobs that read evaluation results exported by other tools."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from insightmill.operators.wide_results import (
    exported_pass_rates,
    exported_verdicts,
    missing_judge_columns,
)
from insightmill.sources import Source, Warehouse, read_table
from insightmill.vocabulary import JUDGE_NAMES

logger = logging.getLogger(__name__)


def verdict_columns(
    spark: SparkSession, source: Source, *, judges: Sequence[str] = JUDGE_NAMES
) -> DataFrame:
    """Unpivot wide exports into verdict rows, accepting any supported judge column name format."""
    return exported_verdicts(read_table(spark, source, "result_exports"), judges)


def export_pass_rates(
    spark: SparkSession,
    source: Source,
    *,
    judges: Sequence[str] = JUDGE_NAMES,
    output: Warehouse | None = None,
) -> DataFrame:
    """Compute each judge's pass rate for every exported run.

    Overwrites `export_pass_rates`. A judge with no column gets a rate of 0, so each such case is
    also logged and written to `missing_judge_columns` with the run's available columns.
    """
    output = output or Warehouse.scratch(spark)
    exports = read_table(spark, source, "result_exports")
    rates = output.table("export_pass_rates").replace(
        exported_pass_rates(exports, judges)
    )
    missing = output.table("missing_judge_columns").replace(
        missing_judge_columns(exports, rates)
    )
    for run_name, judge, columns in missing.toLocalIterator():
        logger.warning(
            "run %s has no column for judge %s; it has %s", run_name, judge, columns
        )
    return rates
