"""Predefined jobs over a directory of catalog tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The README describes the tables. Jobs that persist data write to a new working directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB reference queries for the exact results, and the
tests compare the two implementations.
"""
