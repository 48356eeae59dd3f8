"""Predefined analyses over a directory of Parquet tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that
write tables, models or checkpoints use a new workspace in the shared directory.

A ``*_SQL`` constant is the DuckDB reference query for the plan above it, and reads from
views named after the tables. The test suite compares the two results.
"""
