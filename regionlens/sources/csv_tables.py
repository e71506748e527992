"""Read and write spreadsheet-compatible CSV tables that round-trip exactly.

A table is a directory of UTF-8 files with a header, doubled quotes and an empty field for null.
Reading the files in name order returns the rows in the order they were written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionlens.operators.joins import LookupTable
from regionlens.operators.ordering import POSITION_COLUMN, with_running_total
from regionlens.operators.slicing import SortKey, build_sort_expressions
from regionlens.runtime.scratch import materialize, checkpoint_with_metrics

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    order: Sequence[SortKey] = (),
    drop_columns: Sequence[str] = (),
) -> None:
    """Overwrite the table at ``path`` with ``df``, sorted by ``order`` and without ``drop_columns``."""
    if order:
        # Break ties by partition ID, or rows with equal sort keys would all go to one file and task.
        salted_df = df.withColumn("_origin", F.spark_partition_id())
        df = salted_df.orderBy(*build_sort_expressions([*order, "_origin"])).drop(
            "_origin"
        )
    df.drop(*drop_columns).write.mode("overwrite").options(
        **CSV_OPTIONS, emptyValue=""
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_csv`. Values round-trip, except empty strings become null."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)


def read_numbered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table with a one-based row number in ``sort_pos``, without shuffling the rows.

    Each file is read by a single task, so its rows have consecutive IDs, which a per-file offset
    converts to row numbers. The IDs depend on how a scan packs files into partitions, so the
    offsets and rows come from the same materialized scan.
    """
    file_name = F.col("_metadata.file_name")
    row_id = F.monotonically_increasing_id()
    df = materialize(
        read_csv(spark, path, schema).withColumns({"_file": file_name, "_row": row_id})
    )
    file_stats_df, metrics = checkpoint_with_metrics(
        df.groupBy("_file").agg(
            F.count("*").alias("_rows"), F.max("_row").alias("_last")
        ),
        files=F.count("*"),
    )
    offsets_df = with_running_total(
        file_stats_df, "_end", F.col("_rows"), ["_file"], size=metrics["files"]
    )
    row_number = F.col("_end") - (F.col("_last") - F.col("_row"))
    return (
        LookupTable.of(offsets_df, ["_file"])
        .attach(df)
        .select(row_number.alias(POSITION_COLUMN), *schema.names)
    )
