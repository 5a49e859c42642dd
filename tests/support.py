"""Shared test helpers."""

import json
import os
import time
from collections import Counter
from contextlib import contextmanager
from itertools import islice
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from insightmill.crosscheck import load_job_sql, with_shared_relations
from insightmill.models import Model, dry_run
from insightmill.operators import waves
from insightmill.sources.day_log import DatePartitionedLog
from insightmill.sources.schemas import COLUMNS
from insightmill.sources.tables import Table

HINT_COUNTS_SQL = f"""
    SELECT translate(trim(summary, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS hint, count(*)
    FROM parsed_insights WHERE has_feedback AND hint <> '' GROUP BY hint"""

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class SimulatedCrash(Exception):
    """Raised to simulate the job's process being killed."""


def write_tables(folder, **tables):
    """Append the given tuples to each named table as one Parquet file, and return `folder`."""
    for table, rows in tables.items():
        table_dir = Path(folder) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def connect_duckdb(folder):
    """Return a DuckDB connection with a view per table; tables missing from `folder` are empty."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        else:
            connection.register(table, _to_arrow_table(table, []))
    return connection


def query_duckdb(folder, statement):
    """Run a DuckDB statement, which may reference the shared relations, and return its rows."""
    return connect_duckdb(folder).sql(with_shared_relations(statement)).fetchall()


def to_multiset(rows):
    """Convert rows to a multiset of plain tuples, rounding floats to ten significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_matches_sql(result, job, folder):
    expected = connect_duckdb(folder).sql(load_job_sql(job))
    assert result.columns == expected.columns
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected.fetchall())
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    message = (
        f"in {folder}: surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"
    )
    assert not unexpected and not missing, message


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_after_write(monkeypatch, table, count=1):
    """Raise `SimulatedCrash` as soon as the named table has been written `count` times."""
    written_tables = []

    def inject_crash(write_fn):
        def write_then_crash(self, *args):
            result = write_fn(self, *args)
            written_tables.append(Path(self.path).name)
            if written_tables.count(table) == count:
                raise SimulatedCrash
            return result

        return write_then_crash

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_write", inject_crash(Table._write))
        patch.setattr(DatePartitionedLog, "add", inject_crash(DatePartitionedLog.add))
        yield


@contextmanager
def stop_after_waves(monkeypatch, count):
    """Raise `SimulatedCrash` as soon as `count` waves (batches of calls) have been persisted."""
    original_in_waves = waves.in_waves

    def yield_waves_then_crash(*args):
        yield from islice(original_in_waves(*args), count)
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(waves, "in_waves", yield_waves_then_crash)
        yield


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts each row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read():
        read_counter.add(1)
        return True

    return df.filter(count_read.asNondeterministic()()), read_counter


def corrupt_files(files):
    """Zero out files, preserving size and timestamps, so tests can verify they are never read."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


class RecordingModel:
    """Builds models that log every request to a file shared across processes."""

    def __init__(self, log_path):
        self._log = log_path
        self._seen = 0
        log_path.touch()

    def model(self, respond=dry_run.extract, delay=0.0, name="recorded", **options):
        log_path = str(self._log)

        def client(request):
            start_time = time.monotonic()
            try:
                time.sleep(delay)
                return respond(request)
            finally:
                entry = {**request._asdict(), "prompt": request.prompt}
                line = (
                    json.dumps(
                        {**entry, "began": start_time, "ended": time.monotonic()}
                    )
                    + "\n"
                )
                fd = os.open(log_path, os.O_WRONLY | os.O_APPEND)
                os.write(fd, line.encode())
                os.close(fd)

        return Model(name, lambda: client, **options)

    def take(self):
        """Return the requests logged since the previous call."""
        lines = self._log.read_text().splitlines()
        new_lines, self._seen = lines[self._seen :], len(lines)
        return [json.loads(line) for line in new_lines]


def peak_concurrency(requests):
    """Return the maximum number of recorded requests in flight at the same time."""
    return max(
        sum(other["began"] <= request["began"] < other["ended"] for other in requests)
        for request in requests
    )


def _to_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{round(value, 12):.10g}")
    return value
