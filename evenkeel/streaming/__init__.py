"""Streaming jobs that watch a directory for Parquet files and can be restarted at any point.

Each ``start_*`` function returns the running query for the caller to await or stop. The functions
that take ``(spark, data_dir)`` run the same jobs to completion over an archived table.
"""
