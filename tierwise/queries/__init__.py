"""Predefined reports and jobs that run on a directory of tables, each called as ``query(spark, folder)``.

Each module has a ``_sql`` counterpart with the DuckDB reference queries used by the tests.
Queries that write data use a new directory under ``spark.checkpoint.dir``.
"""
