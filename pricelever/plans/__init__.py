"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns its result.

Jobs that write output take an optional output directory, and jobs that consume estimates take an
optional `release_dir` to load them from instead of fitting. `sql/` contains DuckDB SQL reference
implementations of most jobs, which the tests compare against.
"""
