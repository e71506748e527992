"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regionlens.runtime.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="regionlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits.

    Intended for large results with multiple consumers: each benefits from column pruning, and
    the optimizer has accurate size statistics when choosing a join strategy.
    """
    spark = rows.sparkSession
    path = create_scratch_path(spark, "scratch")
    rows.write.partitionBy(*partition_by).parquet(path)
    SharedPath(spark, path).remove_on_exit()
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized_briefly(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read with the ``reader`` session and deleted on context exit."""
    path = create_scratch_path(reader, "scratch")
    try:
        rows.write.parquet(path)
        yield reader.read.schema(rows.schema).parquet(path)
    finally:
        SharedPath(reader, path).remove()


class StepCheckpoint:
    """Stores an expensive step's result in ``directory`` so that a restarted job can resume from it."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = SharedPath(spark, directory)
        self._receipt = self._folder / "done"

    def is_done(self) -> bool:
        """Return whether an attempt has saved the complete result."""
        return self._receipt.exists()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new attempt directory, isolated from partial writes, and read them back."""
        attempt_id = uuid.uuid4().hex
        rows.write.parquet(f"{self._folder}/{attempt_id}")
        self._receipt.publish_text(attempt_id)
        return self._spark.read.schema(rows.schema).parquet(
            f"{self._folder}/{attempt_id}"
        )

    def read(self) -> DataFrame:
        """Read the saved result."""
        return self._spark.read.parquet(f"{self._folder}/{self._receipt.read_text()}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate their lineage. Intended for aggregates that are read in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and return the result with the metrics observed during the write."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with the metrics observed during the write."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an attached observation that collects ``metrics`` during the first action."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation
