"""Storage layer: Parquet tables with atomic writes, and scratch tables in shared storage."""
