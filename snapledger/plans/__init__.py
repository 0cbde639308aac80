"""Predefined pipelines (plans) over a data directory, each a function of ``(spark, data_dir)``.

A plan selects the tables and dates, then delegates to jobs and analytics. Plans that write data use
a scratch directory under ``spark.checkpoint.dir`` and return the data they wrote. Each plan
module's ``*_sql`` counterpart defines the equivalent DuckDB queries for the tests.
"""
