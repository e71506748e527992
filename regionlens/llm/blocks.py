"""Run Python code in Spark tasks on blocks of rows with a bounded size in bytes."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from regionlens.llm.columns import named, encode_utf8

BLOCK_BYTES = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly below the largest block size, so splitting a batch rarely leaves a small trailing block.
BATCH_BYTES = 4_000_000

Columns = Mapping[str, Any]
Kernel = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def map_blocks(
    df: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each partition in blocks, and return the columns it yields.

    The last column of ``df`` must be a binary payload. A block holds at most ``block_bytes`` of
    payload, or a single row. Columns of ``schema`` that the kernel omits are null.

    Spark holds several off-heap copies of its default 10,000-row batches. If the session has no
    byte limit for batches, this sets one, which stays in effect for the rest of the session.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(_split_batches(batches, block_bytes)):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_kernel, schema)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[list[bytes]], Columns],
    added_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus those ``compute`` derives from the text.

    ``added_ddl`` is the DDL schema of the new columns. No shuffle is needed.
    """
    return with_task_columns(
        df, text_col, lambda blocks: map(compute, blocks), added_ddl, keep
    )


def with_task_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[Iterator[list[bytes]]], Iterable[Columns]],
    added_ddl: str,
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`with_text_columns`, for code that keeps state across blocks.

    ``compute`` is called once per task, and yields columns for each block of texts in order.
    """
    added_cols = StructType.fromDDL(added_ddl).names
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_cols
    ]

    def kernel(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: deque[Columns] = deque()

        def iter_texts() -> Iterator[list[bytes]]:
            for block in blocks:
                pending.append(dict(zip(passthrough_cols, block.columns)))
                yield get_payloads(block)

        for columns in compute(iter_texts()):
            yield {**pending.popleft(), **columns}

    input_df = df.select(*map(named, passthrough_cols), encode_utf8(text_col))
    input_df = input_df.toDF(*(f"column{i}" for i in range(len(passthrough_cols) + 1)))
    return map_blocks(
        input_df, kernel, extend_schema(df, passthrough_cols, added_ddl), block_bytes
    )


def extend_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Return the schema of ``passthrough_cols`` followed by the fields in ``added_ddl``."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )


def get_payloads(block: pa.RecordBatch) -> list[bytes]:
    """Return the values of a block's last column."""
    return block.columns[-1].to_pylist()


def _split_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            max_end = (
                int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
            )
            end = max(max_end, start + 1)
            yield batch.slice(start, end - start)
            start = end


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))

    def build_array(field: pa.Field) -> pa.Array:
        if (values := columns.get(field.name)) is None:
            return pa.nulls(num_rows, field.type)
        if isinstance(values, pa.Array):
            return values if values.type == field.type else values.cast(field.type)
        return pa.array(values, field.type)

    return pa.RecordBatch.from_arrays(
        [build_array(field) for field in arrow_schema], arrow_schema.names
    )
