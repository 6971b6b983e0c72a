"""Runnable jobs.

Every job takes ``(spark, data_dir)`` and returns its main result as a DataFrame. Jobs that also
write tables, reports or models accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL queries, which the
tests use as independent reference implementations.
"""
