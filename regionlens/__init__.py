"""Regional population and GDP indicators on Apache Spark.

The jobs in :mod:`regionlens.plans` transform raw JSON statistical feeds into a dimensional
warehouse, rankings, socioeconomic profiles and CSV reports. :mod:`regionlens.queries` runs each
of them on a directory of Parquet tables.
"""

__version__ = "0.1.0"
