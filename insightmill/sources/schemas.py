"""Schema definitions and validation for the input tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightmill.functions.times import from_epoch_micros

COLUMNS = {
    "reviews": {
        "new_id": "bigint",
        "franchiseid": "bigint",
        "review_date": "date",
        "review": "string",
        "ingested_at": "timestamp_ntz",
    },
    "review_insights": {
        "review_id": "bigint",
        "franchiseid": "bigint",
        "review_date": "date",
        "review": "string",
        "insight": "string",
        "prompt_version": "int",
        "processed_at": "timestamp_ntz",
    },
    "trace_spans": {
        "span_id": "bigint",
        "trace_id": "bigint",
        "parent_span_id": "bigint",
        "span_name": "string",
        "span_type": "string",
        "model_name": "string",
        "alias_name": "string",
        "prompt_version": "int",
        "started_at": "timestamp_ntz",
        "latency_ms": "bigint",
        "request": "string",
        "response": "string",
        "input_tokens": "bigint",
        "output_tokens": "bigint",
        "error_code": "string",
    },
    "golden_reviews": {
        "example_id": "bigint",
        "review": "string",
        "expected_sentiment": "string",
        "expected_topics": "array<string>",
    },
    "eval_runs": {
        "run_id": "bigint",
        "baseline_run_id": "bigint",
        "run_name": "string",
        "prompt_version": "int",
        "started_at": "timestamp_ntz",
    },
    "eval_outputs": {
        "output_id": "bigint",
        "run_id": "bigint",
        "example_id": "bigint",
        "review": "string",
        "reply": "string",
        "error_code": "string",
    },
    "verdicts": {
        "verdict_id": "bigint",
        "output_id": "bigint",
        "judge": "string",
        "model_name": "string",
        "verdict": "string",
        "error_code": "string",
        "judged_at": "timestamp_ntz",
    },
    "result_exports": {
        "export_row_id": "bigint",
        "run_name": "string",
        "cells": "string",
    },
    "judges": {"judge": "string", "instructions": "string"},
    "prompt_log": {
        "seq": "bigint",
        "prompt_name": "string",
        "template_text": "string",
        "commit_message": "string",
        "registered_at": "timestamp_ntz",
    },
    "alias_log": {
        "seq": "bigint",
        "prompt_name": "string",
        "alias_name": "string",
        "prompt_version": "int",
        "assigned_at": "timestamp_ntz",
    },
    "few_shot_examples": {
        "shot_id": "bigint",
        "prompt_name": "string",
        "ordinal": "int",
        "example_input": "string",
        "example_output": "string",
    },
}

# Default values for optional columns. Without ingestion timestamps, each review is treated as
# delivered once, and rows with the same ID as duplicates.
_DEFAULTS = {"reviews": {"ingested_at": "TIMESTAMP_NTZ'1970-01-01 00:00:00'"}}

# Maps each declared type to the other input types that are accepted and cast to it.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("bigint", "smallint", "tinyint"),
    "date": ("timestamp", "timestamp_ntz"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of `table` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select `columns` (default: all declared) with their declared names and types.

    Names are matched case-insensitively, and timezone-aware timestamps are converted to UTC
    wall-clock time. All schema errors are reported together, before any data is read.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    select_exprs, errors = [], []
    for name in columns or COLUMNS[table]:
        expected = COLUMNS[table][name]
        actual = actual_types.get(name)
        if actual == expected or actual in _COMPATIBLE_TYPES.get(expected, ()):
            select_exprs.append(_cast_column(name, actual, expected))
        elif actual is None and name in _DEFAULTS.get(table, {}):
            select_exprs.append(F.expr(_DEFAULTS[table][name]).alias(name))
        else:
            errors.append(f"{name} must be {expected} but is {actual or 'missing'}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*select_exprs)


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Apply defaults to optional columns, which are read as null from files that lack them."""
    defaults = _DEFAULTS.get(table, {})
    return df.withColumns(
        {name: F.coalesce(name, F.expr(sql)) for name, sql in defaults.items()}
    )


def _cast_column(name: str, actual: str, wanted: str) -> Column | str:
    if actual == wanted:
        return name
    column = (
        from_epoch_micros(f"unix_micros({name})")
        if actual == "timestamp"
        else F.col(name)
    )
    return column.cast(wanted).alias(name)
