"""Predefined plans that run on a directory of Parquet tables. Each is a function of ``(spark, data_dir)``.

A plan only sets dates and options; the logic lives in ``operators``, ``jobs`` and ``streaming``. Published
output is written to a new directory under ``spark.checkpoint.dir``. Each plan module has a matching ``*_sql``
module with equivalent DuckDB queries, which the tests use as a reference.
"""
