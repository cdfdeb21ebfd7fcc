"""Named queries: functions that take a SparkSession and a dataset directory and return a DataFrame.

A query that runs a job creates a temporary warehouse in the shared scratch space and returns the
job's output from it. The ``sql`` directory contains equivalent DuckDB queries used by the tests.
"""
