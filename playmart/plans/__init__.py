"""ETL pipeline: load raw JSON into staging, then staging into the star schema."""
