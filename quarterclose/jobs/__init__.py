"""Spark jobs, grouped by domain.

A job is a function ``job(spark, data_dir)`` that returns its result as a DataFrame. Jobs that write their
result also take ``out_dir``, and date-dependent jobs take ``run_date``. A ``.sql`` file next to a job
contains the equivalent DuckDB query, which the tests use as the reference for the job's output.
"""
