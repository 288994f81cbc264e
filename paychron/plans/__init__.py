"""Predefined queries and jobs over a data directory, each a function of (spark, data_dir).

A plan reads its tables, composes operators or runs a job, and returns a DataFrame. Plans that write
output use a new directory under `spark.checkpoint.dir` and do not clean it up; the data directory
is never modified.

Each module has a companion MODULE_sql.py with equivalent DuckDB SQL to cross-check the results.
"""
