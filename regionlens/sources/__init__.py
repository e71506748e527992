"""Readers and writers: Parquet tables, the statistics API, JSON, CSV and JDBC."""
