"""Batch jobs. Each takes `(spark, source)` and returns its result as a DataFrame.

- `source` is a directory of Parquet tables or an `Inputs` instance.
- `output` is the warehouse the job writes to. Its prompt logs take precedence over the source's.
  Defaults to a new scratch warehouse.
- `model` is the model the job calls. Defaults to a dry-run stub.

The `.sql` file next to each job is an independent reference implementation in DuckDB SQL.
"""
