"""Operators for wide-format evaluation results (one column per judge) exported by other tools.

Judge column names vary by tool version. The first candidate name present in a run takes
precedence, even if that column contains only nulls.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from insightmill.functions.json_text import is_json, parse_json_strict
from insightmill.operators.joins import join_dimension, salted_join
from insightmill.operators.relational import aggregate, expand_variants
from insightmill.operators.replies import with_column_no_pushdown
from insightmill.operators.verdicts import filter_scored_verdicts, with_pass_rate
from insightmill.sources.scratch import materialize
from insightmill.vocabulary import PASS

logger = logging.getLogger(__name__)

# Supported judge column name formats, in order of precedence.
COLUMN_NAME_FORMATS = ("{}", "{}/value", "feedback/{}")


def verdict_columns(
    wide_df: DataFrame, judges: Sequence[str], key: Sequence[str] = ()
) -> DataFrame:
    """Unpivot one run's wide DataFrame into rows of `key`, judge, source_column and passed.

    If a judge has no column, log a warning and return null verdicts for it.
    """
    dtypes = dict(wide_df.dtypes)
    variants = []
    for judge in judges:
        name = next(
            (name for name in _candidate_column_names(judge) if name in dtypes), None
        )
        if name is None:
            logger.warning("judge %s has no column among %s", judge, wide_df.columns)
            passed = F.lit(None).cast("boolean")
        else:
            value = F.col("`" + name.replace("`", "``") + "`")
            passed = (
                value if dtypes[name] == "boolean" else value.cast("string") == PASS
            )
        source_column = F.lit(name).cast("string")
        variants.append(
            {"judge": judge, "source_column": source_column, "passed": passed}
        )
    return expand_variants(wide_df, variants).select(
        *key, "judge", "source_column", "passed"
    )


def exported_verdicts(exports: DataFrame, judges: Sequence[str]) -> DataFrame:
    """Extract scored verdicts from runs whose wide rows are stored as JSON objects in `cells`."""
    cells = materialize(
        _extract_judge_cells(exports, judges).filter("form IS NOT NULL"), "cells"
    )
    formats = aggregate(cells, ["run_name", "judge"], "min(form) AS form")
    join_keys = ["run_name", "judge", "form"]
    verdicts = salted_join(
        filter_scored_verdicts(cells),
        formats,
        join_keys,
        ["export_row_id"],
        how="left_semi",
    )
    return verdicts.select(
        "export_row_id", "judge", "run_name", "source_column", "passed"
    )


def exported_pass_rates(exports: DataFrame, judges: Sequence[str]) -> DataFrame:
    """Compute the pass rate per run and judge in a single scan of `cells`."""
    counts_by_format = aggregate(
        _extract_judge_cells(exports, judges),
        ["run_name", "judge", "form", "source_column"],
        "count(*) AS n_total",
        "count(passed) AS n_scored",
        "count_if(passed) AS n_passed",
    )
    counts = aggregate(
        counts_by_format,
        ["run_name", "judge"],
        "min_by(source_column, form) AS source_column",
        "sum(n_total) AS n_total",
        "coalesce(min_by(n_scored, form), 0) AS n_scored",
        "coalesce(min_by(n_passed, form), 0) AS n_passed",
    )
    return with_pass_rate(counts)


def missing_judge_columns(
    exports: DataFrame, rates: DataFrame, names_per_row: int = 1000
) -> DataFrame:
    """List the (run, judge) pairs in `rates` that have no column, with the run's available columns.

    Column lists longer than `names_per_row` are hash-bucketed into rows of roughly that many names.
    """
    missing = rates.filter("source_column IS NULL")
    runs = missing.select("run_name").distinct()
    affected_exports = join_dimension(
        exports, runs, ["run_name"], spread_by=["export_row_id"]
    )
    column_name = F.explode(F.when(is_json("cells"), F.json_object_keys("cells")))
    names = affected_exports.select("run_name", column_name.alias("name")).distinct()
    bucket_counts = aggregate(
        names, ["run_name"], f"ceil(count(*) / {names_per_row}) AS parts"
    )
    column_lists = aggregate(
        salted_join(names, bucket_counts, ["run_name"], spread_by=["name"]),
        ["run_name", F.pmod(F.xxhash64("name"), "parts").alias("part")],
        "array_sort(collect_list(name)) AS columns",
    )
    joined = missing.join(column_lists, "run_name", "left")
    return joined.selectExpr(
        "run_name", "judge", "coalesce(columns, array()) AS columns"
    )


def _extract_judge_cells(exports: DataFrame, judges: Sequence[str]) -> DataFrame:
    """Extract the format index, name and verdict of the preferred column for each row and judge.

    A run uses the column with the lowest format index (`form`) across its rows. That column also
    takes precedence in every row that contains it, so the row's other cells can be ignored.
    """
    names = [name for judge in judges for name in _candidate_column_names(judge)]
    schema = StructType([StructField(name, VariantType()) for name in names])
    parsed = with_column_no_pushdown(
        exports, "parsed", parse_json_strict("cells", schema)
    )
    variants = [
        {"judge": judge, "cell": _coalesce_judge_cells(judge)} for judge in judges
    ]
    return expand_variants(parsed, variants).selectExpr(
        "export_row_id",
        "run_name",
        "judge",
        "cell.form",
        "cell.source_column",
        f"""nullif(cell.json, 'null') IN ('true', '"{PASS}"') AS passed""",
    )


def _coalesce_judge_cells(judge: str) -> Column:
    cells = []
    for format_index, name in enumerate(_candidate_column_names(judge)):
        value = F.col("parsed")[name]
        cell = F.struct(
            F.lit(format_index).alias("form"),
            F.lit(name).alias("source_column"),
            F.to_json(value).alias("json"),
        )
        cells.append(F.when(F.isnotnull(value), cell))
    return F.coalesce(*cells)


def _candidate_column_names(judge: str) -> list[str]:
    return [name_format.format(judge) for name_format in COLUMN_NAME_FORMATS]
