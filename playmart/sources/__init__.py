"""Data sources: raw JSON records from directories or tables, their parsed rows, and Parquet datasets."""
