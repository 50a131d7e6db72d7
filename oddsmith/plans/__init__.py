"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write files also take ``out_dir``, which defaults to a new directory under the shared checkpoint
directory. The ``*_sql`` modules provide DuckDB SQL reference implementations for cross-checking the results.
"""
