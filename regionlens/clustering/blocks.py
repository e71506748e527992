"""Pack nearby points into bounded-size blocks that are reused across k-means iterations."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.clustering import boxes
from regionlens.clustering.boxes import build_block
from regionlens.clustering.features import FEATURES
from regionlens.runtime.scratch import checkpoint_with_metrics
from regionlens.runtime.shipping import pickle_modules_by_value

pickle_modules_by_value(boxes)

POINTS_PER_BLOCK = 2**15
MIN_TASK_BYTES = 2**19
MAX_TASK_BYTES = 2**27
LABEL_COLUMN = "_label"
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Blocks(NamedTuple):
    """Distinct group keys (``groups``) and an RDD of (group label, pickled block) (``packed``)."""

    groups: DataFrame
    packed: RDD[tuple[str, bytes]]


def group_label(group_cols: Sequence[str]) -> Column:
    """Serialize group key columns of any type to a JSON string that identifies the group."""
    return F.to_json(F.struct(*group_cols), TIMESTAMP_FORMAT_OPTIONS).alias(
        LABEL_COLUMN
    )


def pack_blocks(
    points_df: DataFrame, group_cols: list[str], weight_cols: Sequence[str]
) -> Blocks:
    """Pack each group's distinct points and their weights into serialized blocks."""

    def split_by_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            block_ids = batch["_block"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(block_ids)]
            ):
                yield block_ids[start], batch[start:end]

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keyed_chunks in groupby(split_by_block(batches), itemgetter(0)):
            chunks = [chunk for _, chunk in keyed_chunks]
            table = pa.Table.from_batches(chunks)
            values = np.array(
                [table[name].to_numpy() for name in (*FEATURES, *weight_cols)]
            )
            pickled_block = pickle.dumps(
                build_block(*np.split(values, [len(FEATURES)])), protocol=5
            )
            yield chunks[0].select(group_cols).take([0]).append_column(
                "_packed", pa.array([pickled_block])
            )

    block_id = F.xxhash64(
        *group_cols, F.expr(f"monotonically_increasing_id() div {POINTS_PER_BLOCK}")
    )
    schema = points_df.select(
        *group_cols, F.lit(b"").alias("_packed")
    ).schema.toNullable()
    packed_df, metrics = checkpoint_with_metrics(
        points_df.repartitionByRange(*group_cols, *FEATURES)
        .sortWithinPartitions(*group_cols, FEATURES[0])
        .withColumn("_block", block_id)
        .mapInArrow(serialize_blocks, schema),
        size=F.sum(F.length("_packed")),
    )
    total_bytes = metrics["size"] or 1
    num_cores = points_df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(total_bytes / (num_cores * MAX_TASK_BYTES))
    num_partitions = min(num_cores * num_waves, math.ceil(total_bytes / MIN_TASK_BYTES))
    # Repartition round-robin to balance blocks on cluster boundaries across all tasks.
    repartitioned_df = packed_df.select(group_label(group_cols), "_packed").repartition(
        num_partitions
    )
    return Blocks(
        packed_df.select(group_cols).distinct(), repartitioned_df.rdd.map(tuple)
    )
