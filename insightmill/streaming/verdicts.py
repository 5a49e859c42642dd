"""Streaming pass rates for long-running evaluations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from insightmill.operators.joins import near_ids
from insightmill.operators.relational import aggregate
from insightmill.operators.verdicts import get_latest_verdicts, with_pass_rate
from insightmill.sources import Source, Warehouse, read_stream, read_table
from insightmill.streaming.runner import Pace, run_stream

_VERDICT_KEY = ["output_id", "judge"]
_GROUP_KEY = ["run_id", "judge"]


def stream_pass_rates(
    spark: SparkSession,
    source: Source,
    *,
    output: Warehouse | None = None,
    pace: Pace = Pace()
) -> DataFrame:
    """Maintain verdict counts per run and judge in `live_pass_rates`, including re-evaluations.

    The `standing_verdicts` table records each upserted verdict alongside the one it supersedes.
    Counts are updated incrementally from the delta between the two, avoiding a full recount.
    """
    output = output or Warehouse.scratch(spark)
    verdicts_table = output.keyed_table(
        "standing_verdicts", _VERDICT_KEY, precedence=["verdict_id"]
    )
    counts_table = output.counter_table(
        "live_pass_rates", _GROUP_KEY, ["n_total", "n_scored", "n_passed"]
    )
    output_runs_df = read_table(spark, source, "eval_outputs", "output_id", "run_id")

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        latest_df = get_latest_verdicts(batch_df).drop("verdict")
        id_filter = partial(near_ids, wanted=batch_df, column="output_id")
        stored_df = (
            verdicts_table.read(id_filter)
            if verdicts_table.exists()
            else latest_df.limit(0)
        )
        previous_df = stored_df.selectExpr(
            *_VERDICT_KEY, "verdict_id AS old_id", "passed AS old_passed"
        )
        joined_df = latest_df.join(previous_df, _VERDICT_KEY, "left")
        upserts_df = joined_df.filter("old_id IS NULL OR old_id < verdict_id")
        deltas_df = aggregate(
            verdicts_table.append(
                upserts_df.join(output_runs_df, "output_id"), batch_name
            ),
            _GROUP_KEY,
            "count(*) - count(old_id) AS n_total",
            "count(passed) - count(old_passed) AS n_scored",
            "count_if(passed) - count_if(old_passed) AS n_passed",
        )
        counts_table.append(deltas_df, batch_name)

    verdicts_df = read_stream(spark, source, "verdicts", pace.files_per_batch)
    run_stream(
        verdicts_df.select(*_VERDICT_KEY, "verdict_id", "verdict"),
        write_batch,
        counts_table,
        pace,
    )
    return with_pass_rate(counts_table.read())
