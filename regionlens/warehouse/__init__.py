"""The Parquet warehouse and its load jobs."""
