"""DataFrame helpers for deduplication, upserts, surrogate keys and schema alignment."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionlens.runtime.session import get_shuffle_partitions
from regionlens.schemas import LONG


def require_columns(df: DataFrame, columns: Iterable[str], operation: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{operation} needs the missing columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    casts = [
        f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
    return df.selectExpr(*casts)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive new columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into every filter that references it. The
    optimizer does not look inside generators, so a single-row generator evaluates each only once.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    packed_df = df.withColumn("_computed", computed)
    return packed_df.selectExpr("* EXCEPT (_computed)", "inline(array(_computed))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def keep_first(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first by ``order_by``."""
    return _deduplicate(df, key_columns, order_by, F.min)


def keep_last(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order_by``."""
    return _deduplicate(df, key_columns, order_by, F.max)


def upsert(
    target_df: DataFrame, batch_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with the rows of ``batch_df`` inserted or updated by key.

    A batch row overwrites every column, even with null. No rows are deleted.
    """
    return batch_df.unionByName(
        target_df.join(batch_df.select(*key_columns), list(key_columns), "left_anti")
    )


def with_surrogate_ids(
    batch_df: DataFrame,
    target_df: DataFrame,
    key_columns: Sequence[str],
    id_column: str,
    max_id: int,
) -> DataFrame:
    """Assign each batch row the existing id for its key, or a new id above ``max_id``.

    New keys are hashed into n buckets that are numbered independently, each using every n-th id.
    The ids are therefore unique, nearly consecutive and deterministic across task retries.
    """
    key_columns = list(key_columns)
    existing_ids = target_df.select(*key_columns, id_column).join(
        batch_df.select(*key_columns), key_columns, "left_semi"
    )
    num_buckets = 4 * get_shuffle_partitions(batch_df.sparkSession)
    bucket = F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))
    row_number = F.row_number().over(
        Window.partitionBy(bucket, F.isnull(id_column)).orderBy(*key_columns)
    )
    new_id = (row_number.cast(LONG) - 1) * num_buckets + bucket + (max_id + 1)
    return batch_df.join(existing_ids, key_columns, "left").withColumn(
        id_column, F.coalesce(id_column, new_id)
    )


def _deduplicate(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Unlike a window, an aggregate reduces hot keys map-side, before the shuffle.
    value_columns = [
        name for name in df.columns if name not in (*key_columns, *order_by)
    ]
    deduplicated_df = df.groupBy(*key_columns).agg(
        agg_func(F.struct(*order_by, *value_columns)).alias("_kept")
    )
    return deduplicated_df.select(*key_columns, "_kept.*")
