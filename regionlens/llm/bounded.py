"""Select a size-bounded subset of a table, by frequency or by hash sampling."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.llm.columns import hash_uniform

BUCKETS_PER_DOUBLING = 8


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the rows whose ``count`` exceeds the lowest threshold that leaves at most ``limit``.

    The threshold comes from a histogram to avoid a global sort. ``counts`` is scanned twice.
    """
    bucket = F.floor(F.log2("count") * BUCKETS_PER_DOUBLING)
    cutoff, num_rows = -1, 0
    for bucket_id, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (num_rows := num_rows + bucket_size) > limit:
            cutoff = bucket_id
            break
    return counts.filter(bucket > cutoff).toArrow()


def hash_sample(
    df: DataFrame, total_rows: int, sample_size: int, key: Column
) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest hashes of ``key``, ordered by hash."""
    key_hash = hash_uniform(key)
    fraction = (sample_size + 6 * math.sqrt(sample_size)) / max(total_rows, 1)
    return df.filter(key_hash < fraction).orderBy(key_hash).limit(sample_size)
