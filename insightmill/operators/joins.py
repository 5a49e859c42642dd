"""Joins that handle skewed keys and unexpectedly large inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DatetimeType, NumericType

from insightmill.functions.times import week_start
from insightmill.operators.relational import aggregate, filter_from_min
from insightmill.session import get_shuffle_partitions
from insightmill.sources.scratch import materialize

_SALT_COLUMN = "_salt"
_MAX_INLINED_ROWS = 256
_MOST_INLINED_ROW_BYTES = 32 * 1024
_MOST_BROADCAST_ROWS = 200_000
_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_IDS_PER_BLOCK = 1024
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def fan_out(
    df: DataFrame, variants: DataFrame, most_inlined: int = _MAX_INLINED_ROWS
) -> DataFrame:
    """Cross join `df` with a config table, such as templates or judges.

    A small table is inlined into the plan as a literal, avoiding a shuffle. A larger one is
    replicated across the salt buckets of `df` and joined on the salt, with the same result.
    """
    if (json_rows := rows_to_inline(variants, most_inlined)) is not None:
        json_array = F.lit(f"[{','.join(json_rows)}]")
        variants_array = F.from_json(
            json_array, ArrayType(variants.schema), _MICROSECOND_TIMESTAMP_OPTIONS
        )
        return df.select("*", F.inline(variants_array))
    num_buckets = get_shuffle_partitions(df.sparkSession)
    replicated_df = variants.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return (
        _with_salt(df, spread_by=())
        .join(replicated_df.hint("merge"), _SALT_COLUMN)
        .drop(_SALT_COLUMN)
    )


def rows_to_inline(
    variants: DataFrame, most_inlined: int = _MAX_INLINED_ROWS
) -> list[str] | None:
    """Collect a config table's rows as JSON, or return None if `fan_out` cannot inline them."""
    row_json = F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS)
    inlinable_json = F.when(
        F.octet_length(row_json) <= _MOST_INLINED_ROW_BYTES, row_json
    )
    json_rows = [
        row[0]
        for row in variants.select(inlinable_json).limit(most_inlined + 1).collect()
    ]
    return (
        json_rows if len(json_rows) <= most_inlined and None not in json_rows else None
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a table is safe to broadcast, without fully scanning a large one."""
    if df.select().offset(_MOST_BROADCAST_ROWS).take(1):
        return False
    fixed_width_types = (BooleanType, DatetimeType, NumericType)
    if all(isinstance(field.dataType, fixed_width_types) for field in df.schema):
        return True
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= _MAX_BROADCAST_BYTES


def join_dimension(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a dimension table by broadcast if it is small enough, otherwise by `salted_join`."""
    if is_broadcastable(table):
        return df.join(F.broadcast(table), list(key), how)
    return salted_join(df, table, key, spread_by, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a table with few rows per key, salting to handle key skew in `df`.

    Rows are salted by `spread_by`, and each table row is replicated only to the salts present for
    its key. Hot keys are thus spread across all tasks, while rare keys need no extra copies.
    """
    salted_df = _with_salt(df, spread_by)
    replicated_df = (
        salted_df.select(*key, _SALT_COLUMN).distinct().join(table, list(key))
    )
    return salted_df.join(replicated_df, [*key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def near_ids(history: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Prefilter a large history table, without a shuffle, for a join to `wanted` on an integer id.

    Keeps all rows whose id is in `wanted`, and others only if they share an id block with one. New
    ids are clustered, so their blocks are few enough to broadcast even when the ids are not.
    The blocks are materialised with their minimum ids, so `wanted` is scanned only once.
    """
    block_id = F.expr(f"{column} DIV {_IDS_PER_BLOCK}")
    min_ids = aggregate(
        wanted, [block_id.alias("_block")], f"min({column}) AS {column}"
    )
    blocks = materialize(min_ids, "blocks")
    recent_df = filter_from_min(history, column, blocks)
    if not is_broadcastable(blocks):
        return recent_df
    return recent_df.join(
        F.broadcast(blocks.select("_block")), block_id == F.col("_block"), "left_semi"
    )


def point_in_time_join(
    events: DataFrame, periods: DataFrame, time_col: str, key: Sequence[str] = ()
) -> DataFrame:
    """Left join each event to the period that is valid for its key at `time_col`.

    A period covers [`valid_from`, `valid_to`), with a null `valid_to` while it is open. Periods are
    exploded into weekly buckets, turning the range join into an equi-join: an event is compared
    only with periods in its own week. Events after the last change are clamped to that change's
    week. If the exploded periods are too large to broadcast, weeks are salted as in `salted_join`.
    """
    last_week = periods.agg(F.max(week_start("valid_from"))).scalar()
    key_aliases = {name: f"_period_{name}" for name in key}
    weeks = F.sequence(
        week_start("valid_from"), "_last_week", F.expr("INTERVAL 7 DAYS")
    )
    weekly_periods = (
        periods.withColumnsRenamed(key_aliases)
        .withColumn("_last_week", F.coalesce(week_start("valid_to"), last_week))
        .withColumn("_period_week", F.explode(weeks))
    )
    join_conditions = [
        *(f"{name} = {alias}" for name, alias in key_aliases.items()),
        "_week = _period_week",
        f"valid_from <= {time_col}",
        f"(valid_to IS NULL OR {time_col} < valid_to)",
    ]
    weekly_events = events.withColumn("_week", F.least(week_start(time_col), last_week))
    if is_broadcastable(weekly_periods):
        weekly_periods = F.broadcast(weekly_periods)
    else:
        weekly_events = _with_salt(weekly_events, spread_by=())
        join_keys = [*key_aliases.values(), "_period_week"]
        salts = (
            weekly_events.select(*key, "_week", _SALT_COLUMN)
            .distinct()
            .toDF(*join_keys, "_period_salt")
        )
        weekly_periods = weekly_periods.join(salts, join_keys)
        join_conditions.append(f"{_SALT_COLUMN} = _period_salt")
    joined_df = weekly_events.join(
        weekly_periods, F.expr(" AND ".join(join_conditions)), "left"
    )
    temp_cols = ("_week", "_period_week", "_last_week", _SALT_COLUMN, "_period_salt")
    return joined_df.drop(*temp_cols, *key_aliases.values())


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a salt by hashing `spread_by`, or else the whole row (as JSON; maps cannot be hashed)."""
    row_hash = (
        F.xxhash64(*spread_by) if spread_by else F.xxhash64(F.to_json(F.struct("*")))
    )
    num_buckets = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(_SALT_COLUMN, F.pmod(row_hash, F.lit(num_buckets)).cast("int"))
