"""Order load jobs: rollups, target tables, incremental batches and data quality."""
