"""Replay static tables through streaming jobs, to backfill from an archive or to test a job."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from regionlens.runtime.files import SharedPath


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files under ``folder`` and its subfolders as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available_now(checkpoint_folder: str, **writers: DataStreamWriter) -> None:
    """Start each query from its checkpoint, process all available data, then stop it."""
    queries = []
    try:
        for name, writer in writers.items():
            configured_writer = writer.option(
                "checkpointLocation", f"{checkpoint_folder}/{name}"
            )
            queries.append(configured_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class DeliverySimulator:
    """Simulate tables arriving under a new ``folder`` in ``count`` deliveries.

    Rows are distributed round-robin, so deliveries include late records and duplicates of earlier
    ones.
    """

    def __init__(self, spark: SparkSession, folder: str, count: int = 3):
        self.folder = folder
        self.count = count
        self._spark = spark
        self._files: dict[str, int] = {}

    def stream_of(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` for delivery and return a stream that will receive its rows unchanged."""
        delivery_id = F.pmod(F.monotonically_increasing_id(), F.lit(self.count))
        staging_path, inbox_path = (
            f"{self.folder}/{stage}/{name}" for stage in ("waiting", "inbox")
        )
        df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            staging_path
        )
        SharedPath(self._spark, inbox_path).make_folder()
        file_count = self._files[name] = len(
            SharedPath(self._spark, staging_path).glob("*/*.parquet")
        )
        return read_parquet_stream(
            self._spark, inbox_path, df.schema, math.ceil(file_count / self.count)
        )

    def deliver(self, *delivery_ids: int, **writers: DataStreamWriter) -> None:
        """Move the given deliveries to each table's inbox and process them in micro-batches."""
        root = SharedPath(self._spark, self.folder)
        for name, delivery_id in product(self._files, delivery_ids):
            delivery_path = root / f"waiting/{name}/delivery={delivery_id}"
            if delivery_path.exists():
                delivery_path.move_to(root / f"inbox/{name}/{delivery_id}")
        run_available_now(f"{self.folder}/progress", **writers)

    def play(self, **writers: DataStreamWriter) -> None:
        """Replay all deliveries, restarting the queries from their checkpoints after the first."""
        self.deliver(0, **writers)
        self.deliver(*range(1, self.count), **writers)
