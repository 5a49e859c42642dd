"""Row-level model inference for DataFrames and SQL.

Only the prompt is serialised to Python and only the reply and its metrics are returned, both in
Arrow batches; all other columns stay in the JVM. Replies are materialised eagerly, so filter and
limit the input first.
"""

import math
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from insightmill.models.caller import ModelCaller
from insightmill.models.chat import Model
from insightmill.operators.joins import fan_out, rows_to_inline
from insightmill.operators.waves import (
    infer_in_batches,
    get_unthrottled_task_count,
    get_batch_size,
)
from insightmill.session import get_task_slots

SQL_FUNCTION = "query_model"

_ATTEMPT_TYPE = pa.struct(
    {
        "started_at": pa.int64(),
        "latency_ms": pa.int64(),
        "input_tokens": pa.int64(),
        "output_tokens": pa.int64(),
        "error_code": pa.string(),
        "error_message": pa.string(),
    }
)
_CALL_RESULT_TYPE = pa.struct(
    {"reply": pa.string(), "attempts": pa.list_(_ATTEMPT_TYPE)}
)


def complete(
    rows: DataFrame,
    prompt: Column,
    model: Model,
    allowed: Column | None = None,
    variants: DataFrame | None = None,
) -> DataFrame:
    """Run `prompt` per row eagerly in checkpointed batches; add `prompt`, `reply` and `attempts`.

    `attempts` lists the start time, latency, token counts and error of each request. Null prompts
    are skipped. If all attempts fail, the reply is null and the job continues. `allowed` is an
    array of the valid replies. The prompt is not persisted; it is rendered again when the result
    is read.

    With `variants`, each row is sent once per row of that config table, as in `fan_out`.
    Where possible, the fan-out happens inside the inference task, so each row is shuffled once.
    """
    calls_per_row = 1 if variants is None else _get_in_task_fan_out(variants, model)
    if not calls_per_row:
        return complete(fan_out(rows, variants), prompt, model, allowed)
    call_udf = _build_call_udf(model, split_concurrency(rows.sparkSession, model)[1])
    request_cols = [
        prompt,
        F.lit(None).cast("array<string>") if allowed is None else allowed,
    ]

    def infer_batch(batch_df: DataFrame) -> DataFrame:
        repartitioned_df = spread_calls(batch_df, model)
        expanded_df = (
            repartitioned_df
            if variants is None
            else fan_out(repartitioned_df, variants)
        )
        return expanded_df.withColumn("_call", call_udf(*request_cols))

    results = infer_in_batches(rows, request_cols, model, infer_batch, calls_per_row)
    return results.withColumn("prompt", prompt).select("*", "_call.*").drop("_call")


def register_models(
    spark: SparkSession,
    *models: Model,
    views: Mapping[str, DataFrame] | None = None,
    function: str = SQL_FUNCTION,
) -> None:
    """Register the SQL UDF `query_model(model_name, prompt)`, returning raw replies from `models`.

    The UDF returns null for a null prompt or a failed call. It is marked nondeterministic, so a
    query that both filters on and selects a reply calls the model only once.

    `views` are registered as temporary views, repartitioned to a task count that satisfies every
    model's `max_in_flight`. A query that calls a concurrency-limited model from too many tasks
    fails rather than exceeding the limit.
    """
    registry = {
        model.name: (model, *split_concurrency(spark, model)) for model in models
    }
    for view, df in (views or {}).items():
        df.repartition(
            min(num_tasks for _, num_tasks, _ in registry.values())
        ).createOrReplaceTempView(view)

    def create_caller(name: str) -> ModelCaller:
        if name not in registry:
            raise LookupError(f"unknown model {name!r}; registered: {sorted(registry)}")
        model, num_tasks, num_threads = registry[name]
        if model.max_in_flight and TaskContext.get().partitionId() >= num_tasks:
            raise RuntimeError(
                f"{name} may be called from {num_tasks} tasks: select from a view given to"
                f" register_models, or from a subquery with the hint REPARTITION({num_tasks})"
            )
        return ModelCaller(model, num_threads)

    @F.arrow_udf("string")
    def query_model(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        callers: dict[str, ModelCaller] = {}
        for name_batch, prompt_batch in batches:
            names, prompts = _decode_strings(name_batch), _decode_strings(prompt_batch)
            replies = [None] * len(prompts)
            for name in set(names):
                if name not in callers:
                    callers[name] = create_caller(name)
                indices = [
                    index for index, row_model in enumerate(names) if row_model == name
                ]
                calls = callers[name].call_all([prompts[index] for index in indices])
                for index, call in zip(indices, calls):
                    replies[index] = call.reply
            yield pa.array(replies, pa.string())

    spark.udf.register(function, query_model.asNondeterministic())


def split_concurrency(spark: SparkSession, model: Model) -> tuple[int, int]:
    """Return the task count and threads per task that satisfy the model's concurrency limit.

    Tasks cannot coordinate, so the limit is divided among a fixed number of them. It then holds
    even if the cluster scales up during the job.
    """
    if model.max_in_flight is None:
        return get_unthrottled_task_count(spark), 1
    num_threads = math.ceil(model.max_in_flight / get_task_slots(spark))
    return model.max_in_flight // num_threads, num_threads


def spread_calls(rows: DataFrame, model: Model) -> DataFrame:
    """Repartition rows evenly across the tasks that call `model`, regardless of key or file skew."""
    return rows.repartition(split_concurrency(rows.sparkSession, model)[0])


def _get_in_task_fan_out(variants: DataFrame, model: Model) -> int | None:
    """Return the number of `variants`, or None if rows must be fanned out before repartitioning.

    That is required if a resumed run has completed some of a row's requests, if a join would
    reshuffle rows and break the concurrency limit, or if a batch would have fewer rows than tasks.
    """
    if model.journal and model.journal.earlier_waves:
        return None
    spark = variants.sparkSession
    inlined_rows = rows_to_inline(variants)
    calls_per_task = get_batch_size(spark, model) // split_concurrency(spark, model)[0]
    return (
        len(inlined_rows)
        if inlined_rows and len(inlined_rows) <= calls_per_task
        else None
    )


def _build_call_udf(
    model: Model, num_threads: int
) -> Callable[[Column, Column], Column]:
    @F.arrow_udf(from_arrow_type(_CALL_RESULT_TYPE))
    def call_model(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        caller = None
        for prompts, allowed in batches:
            caller = caller or ModelCaller(model, num_threads)
            yield pa.array(
                caller.call_all(_decode_strings(prompts), allowed.to_pylist()),
                _CALL_RESULT_TYPE,
            )

    return call_model.asNondeterministic()


def _decode_strings(strings: pa.Array) -> list[str | None]:
    """Decode a batch of Spark strings, which are not guaranteed to be valid UTF-8."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [None if text is None else text.decode(errors="replace") for text in encoded]
