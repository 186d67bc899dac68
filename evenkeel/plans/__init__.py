"""Retail batch jobs.

Each module provides pipeline functions that operate on DataFrames and paths, and predefined
queries that take ``(spark, data_dir)`` and read their tables from that directory. Queries that
write output default to a new path in the shared directory. Each package's ``sql`` module defines
the expected query results in plain DuckDB SQL.
"""
