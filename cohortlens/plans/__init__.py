"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module defines the results of the corresponding jobs in DuckDB SQL, as an
independent reference implementation for the tests to compare against.
"""
