"""Predefined queries that take ``(spark, data_dir)`` and return a DataFrame.

The data directory contains the Parquet tables listed in the README. Plans that run a job write its
output to scratch space; call the job directly to choose the output path. Each ``*_sql`` module
provides DuckDB reference queries to independently verify the corresponding plan module.
"""
