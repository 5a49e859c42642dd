from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from insightmill.sources import (
    Inputs,
    SchemaError,
    Warehouse,
    materialize,
    read_table,
    tables,
)
from insightmill.sources.scratch import scratch_path
from tests.support import to_multiset


def pairs(spark, *rows):
    values = ", ".join(
        f"({'NULL' if key is None else key}, {value})" for key, value in rows
    )
    return spark.sql(
        f"SELECT int(k) AS k, bigint(v) AS v FROM VALUES {values} AS t(k, v)"
    )


def test_read_table_ignores_column_case_and_widens_types(spark):
    source_df = spark.sql(
        """SELECT 1 AS new_id, 2S AS franchiseID, TIMESTAMP'2025-01-02 01:00:00Z' AS review_date,
                  'ok' AS review, 'unused' AS extra"""
    )
    columns = ("new_id", "franchiseid", "review_date", "review")
    df = read_table(spark, Inputs(tables={"reviews": source_df}), "reviews", *columns)
    assert df.dtypes == list(zip(columns, ["bigint", "bigint", "date", "string"]))
    assert tuple(df.first()) == (1, 2, date(2025, 1, 2), "ok")


def test_all_schema_errors_are_reported_together(spark):
    labelled_df = spark.sql(
        "SELECT 1L AS example_id, 'ok' AS review, 'price' AS expected_topics"
    )
    with pytest.raises(
        SchemaError, match="expected_sentiment.*missing.*expected_topics.*string"
    ):
        read_table(
            spark, Inputs(tables={"golden_reviews": labelled_df}), "golden_reviews"
        )


def test_output_tables_can_be_inputs_by_path_and_by_catalog_name(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), schema="published").table("judges")
    table.replace(spark.sql("SELECT 'old' AS judge, '' AS instructions"))
    table.replace(spark.sql("SELECT 'a' AS judge, '' AS instructions"))
    table.append(spark.sql("SELECT 'b' AS judge, '' AS instructions"))
    for location in (table.path, "published.judges"):
        df = read_table(spark, Inputs(tables={"judges": location}), "judges", "judge")
        assert to_multiset(df) == to_multiset([("a",), ("b",)])


def test_failed_replace_preserves_existing_rows_and_allows_retry(spark, output):
    table = output.table("t")
    table.replace(pairs(spark, (1, 1)))
    failing_df = spark.range(8).select(
        F.lit(1).alias("k"), F.expr("1L DIV (id - 7)").alias("v")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert to_multiset(output.table("t").read()) == to_multiset([(1, 1)])
    table.replace(table.read().withColumn("v", F.col("v") + 1))
    assert to_multiset(output.table("t").read()) == to_multiset([(1, 2)])


def test_append_is_idempotent_per_batch_id(spark, output):
    table = output.table("t")
    table.append(pairs(spark, (1, 1)), "monday")
    assert to_multiset(table.append(pairs(spark, (9, 9)), "monday")) == to_multiset(
        [(1, 1)]
    )
    table.append(pairs(spark, (1, 1)), "tuesday")
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="folder name"):
        table.append(pairs(spark, (1, 1)), "../elsewhere")


def test_upserts_follow_precedence_regardless_of_write_order(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), schema="merged").keyed_table(
        "greatest", ["k"], ["v"]
    )
    table.append(pairs(spark, (1, 5), (2, 5), (None, 5)))
    table.append(pairs(spark, (1, 3), (3, 3), (None, 7)))
    assert to_multiset(table.read()) == to_multiset([(1, 5), (2, 5), (3, 3), (None, 7)])
    assert to_multiset(spark.table("merged.greatest")) == to_multiset(table.read())


def test_counter_table_preserves_totals_and_skips_replays_after_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "_MOST_UNMERGED_WRITES", 2)
    table = output.counter_table("t", ["k"], ["v"])
    for batch_id, delta in (("a", 5), ("b", -2), ("c", 1), ("b", -2), ("d", 10)):
        table.append(pairs(spark, (1, delta)), batch_id)
    assert to_multiset(table.read()) == to_multiset([(1, 14)])
    assert len(table.folders()) == 2


def test_replay_completes_partially_logged_batch(spark, output):
    def make_log_df(*keys):
        return pairs(spark, *((key, 0) for key in keys)).withColumn(
            "day", F.lit(days[0])
        )

    log = output.day_log("log", ["k"])
    days = [date(2025, 3, 9)]
    for batch_id, keys in [("first", [1]), ("second", [2]), ("second", [1, 2, 3, 3])]:
        log.add(make_log_df(*keys), days, batch_id)
    assert to_multiset(
        log.read(days, like=make_log_df(0), batch="second")
    ) == to_multiset(make_log_df(2, 3))
    assert spark.read.parquet(log.path).count() == 3


def test_reading_unwritten_table_raises_file_not_found(output):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        output.table("t").read()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(
        spark.sql("SELECT rand() AS r, TIMESTAMP_NTZ'2025-03-09 02:30' AS at"), "t"
    )
    assert materialized_df.collect() == materialized_df.collect()
    assert materialized_df.first().at == datetime(2025, 3, 9, 2, 30)
    assert (
        Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
        in materialized_df.inputFiles()[0]
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "t")
