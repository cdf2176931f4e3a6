"""Data quality checks for records that the load rejects, truncates, drops or duplicates."""
