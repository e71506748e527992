"""Job entry points, each taking a Spark session and a directory of Parquet tables.

Jobs that write output use a new directory under ``spark.checkpoint.dir`` and return the data read
back. Each ``*_sql`` module defines its sibling module's expected results in DuckDB SQL for tests.
"""
