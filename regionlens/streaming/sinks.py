"""Streaming sinks that incrementally update a keyed table.

Jobs in this package return a ``DataStreamWriter``; the caller adds a checkpoint location and a
trigger. None sets a watermark, because official statistics are revised years later and late data
must never be dropped. Streaming state therefore holds one row per key; ``get_session`` configures
RocksDB to store it. The number of state store partitions is fixed by the value of
``spark.sql.shuffle.partitions`` when the checkpoint is created.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from regionlens.runtime.scratch import materialized_briefly
from regionlens.warehouse.table import Partition, Table

LAST_BATCH = "last_batch"
# How long replaced files stay available to in-flight readers after a stream rewrites a partition.
REPLACED_FILE_RETENTION_SECONDS = 3600


def upsert_into(
    table: Table,
    changes: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    afterwards: Callable[[Sequence[Partition]], None] | None = None,
) -> DataStreamWriter:
    """Atomically upsert each micro-batch of ``changes`` into ``table``.

    ``transform`` converts a batch to table rows, and ``afterwards`` is called with the affected
    partitions or buckets; only those are rewritten. Each row holds the full new values for its
    key, so the write is idempotent when Spark retries a batch after a failure.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with ExitStack() as stack:
            # Materialize the batch: every action on it would update the streaming state again,
            # and the stream's own session has adaptive query execution disabled.
            updates = stack.enter_context(materialized_briefly(batch_df, table.spark))
            if transform:
                updates = stack.enter_context(
                    materialized_briefly(transform(updates), table.spark)
                )
            affected_partitions = table.upsert(updates)
        table.remove_replaced(REPLACED_FILE_RETENTION_SECONDS)
        if affected_partitions and afterwards:
            afterwards(affected_partitions)

    return changes.writeStream.outputMode("update").foreachBatch(upsert_batch)


def accumulate_into(
    table: Table, stream_df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Add each micro-batch's ``aggregate`` result to the totals in a small ``table``, exactly once.

    The batch id is committed with the totals, so the table is tied to a single checkpoint.
    """
    table.create(aggregate(stream_df).schema)
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema.names if name not in table.key
    ]

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate retried batches too, because evaluation is what persists the streaming state.
        staged_totals = table.stage(
            aggregate(batch_df)
            .unionByName(table.read())
            .groupBy(table.key)
            .agg(*sum_exprs)
        )
        if table.note(LAST_BATCH) != batch_id:
            table.commit(staged_totals, {LAST_BATCH: batch_id})
        table.remove_replaced(REPLACED_FILE_RETENTION_SECONDS)

    return stream_df.writeStream.outputMode("update").foreachBatch(accumulate_batch)


def create_report_refresher(
    report_table: Table,
    source_table: Table,
    summarize: Callable[[DataFrame, list[str]], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> Callable[[Sequence[Partition]], None]:
    """Create ``report_table`` and return a callback that refreshes it from changed source buckets.

    ``summarize`` aggregates ``source_table`` rows by the given columns, which identify a bucket.
    These summaries are stored and ``combine`` merges them into each partition's report, so a batch
    only reads the source buckets it changed.
    """
    layout_cols = source_table.layout
    summary_table = Table(
        source_table.spark, f"{report_table.folder}/summaries", layout_cols, layout_cols
    )
    summary_table.create(
        summarize(source_table.read_with_layout([]), layout_cols).schema
    )
    report_table.create(combine(summary_table.read([])).schema)

    def refresh_report(buckets: Sequence[Partition]) -> None:
        updated_summaries = summarize(
            source_table.read_with_layout(buckets), layout_cols
        )
        summary_table.commit(summary_table.stage(updated_summaries), emptied=buckets)
        partitions = {bucket[: len(report_table.partition_by)] for bucket in buckets}
        report_table.commit(
            report_table.stage(combine(summary_table.read(partitions))),
            emptied=partitions,
        )
        for table in (summary_table, report_table):
            table.remove_replaced(REPLACED_FILE_RETENTION_SECONDS)

    return refresh_report
