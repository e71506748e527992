"""Filters documents using keep/drop decisions computed on narrow tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.llm.columns import named, packed, unpack_rows
from regionlens.operators.joins import LookupTable
from regionlens.runtime.scratch import checkpoint_with_metrics

ROW_HASH_COLUMN = "mark"
HASH_ROW_BYTES = 96


def compute_row_hash(key: str, text: str) -> Column:
    """Return a (key, text hash) struct that identifies a document across scans.

    The hash distinguishes documents whose key is null or shared with other texts.
    """
    return F.struct(named(key).alias("key"), F.xxhash64(named(text)).alias("hash"))


def filter_kept_rows(
    docs: DataFrame, decisions_df: DataFrame, key: str, text: str
) -> DataFrame:
    """Return the documents flagged as ``kept`` in ``decisions_df``.

    ``decisions_df`` must have a row, with its row hash, for each document. At most one row is kept
    per key and text. Only dropped or duplicated row hashes are joined, so the texts are not
    shuffled unless there are too many of those to broadcast.
    """
    exceptions_df, metrics = checkpoint_with_metrics(
        decisions_df.groupBy(ROW_HASH_COLUMN)
        .agg(F.bool_or("kept").alias("keep_one"), F.count("*").alias("rows"))
        .filter("NOT keep_one OR rows > 1")
        .drop("rows"),
        marks=F.count("*"),
        repeated=F.count_if("keep_one"),
    )
    lookup = LookupTable(
        exceptions_df, [ROW_HASH_COLUMN], metrics["marks"], HASH_ROW_BYTES
    )
    joined_df = lookup.attach(packed(docs, mark=compute_row_hash(key, text)), "left")
    result_df = joined_df.filter("keep_one IS NULL")
    if metrics["repeated"]:
        result_df = result_df.unionByName(
            joined_df.filter("keep_one").dropDuplicates([ROW_HASH_COLUMN])
        )
    return unpack_rows(result_df)
