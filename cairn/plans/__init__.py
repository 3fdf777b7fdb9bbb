"""Queries over stored tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<name>.parquet``), runs the jobs from
``cairn.operators`` and returns the result. Next to several queries is a
``*_SQL`` constant: the same result written as plain SQL over the raw tables,
which the test suite runs in DuckDB as an independent check.
"""
