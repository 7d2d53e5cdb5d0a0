"""End-to-end jobs and reports built from the sources, operators and streams.

Functions that take `(spark, data_dir)` read the tables in a data directory and return a result.
Those that also write accept an `output` path, which defaults to a new directory under the shared
directory.

The `_SQL` constants are equivalent DuckDB queries, which the tests compare with the Spark results.
"""
