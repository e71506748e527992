"""A keyed Parquet table with atomic commits.

Plain Parquet does not support merges, and an interrupted overwrite loses data. Spark therefore
writes each new version of a partition to a new directory, and a small JSON manifest, published
last, lists the directories that make up the table. Readers ignore anything not in the latest
manifest. Only one application may write at a time.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionlens.operators.rows import conform_to_schema, create_empty_df, upsert
from regionlens.runtime.files import SharedPath
from regionlens.schemas import INT, TEXT, record

# Partition column values, which are non-null integers; () for an unpartitioned table.
# In a bucketed table, an extra trailing value selects a single bucket within the partition.
Partition = tuple[int, ...]

WRITE = "write"
BUCKET = "bucket"


@dataclass(frozen=True)
class StagedWrite:
    """Rows staged in the table directory, read back from storage, with their write metrics."""

    write: str
    partitions: Sequence[Partition]
    rows: DataFrame
    size: int
    highest_serial: int


@dataclass
class _Version:
    """The table manifest as of one commit.

    ``parts`` maps each partition to the write that contains it, or to None if it was emptied.
    Unlisted partitions are still in the ``adopted`` files.
    """

    schema: dict[str, Any]
    adopted: str | None = None
    buckets: int = 1
    number: int = 0
    parts: dict[str, str | None] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    highest_serial: int | None = None

    def count_in(self, staged: StagedWrite) -> None:
        """Update the surrogate key high-water mark, if it has been initialized."""
        if self.highest_serial is not None:
            self.highest_serial = max(self.highest_serial, staged.highest_serial)


class Table:
    """A versioned table stored in ``folder``. ``key`` must include the ``partition_by`` columns.

    ``serial`` optionally names a surrogate key column whose high-water mark the table tracks.
    A new table hashes each partition into ``buckets`` by key, so that a small upsert rewrites
    little data; an existing table keeps the bucket count it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        serial: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.serial = serial
        self._first_buckets = buckets
        self._data = SharedPath(spark, f"{folder}/data")
        self._versions = SharedPath(spark, f"{folder}/versions")
        self._lock = threading.Lock()
        self._last_seen: tuple[int, str] | None = None
        self._own_writes: set[str] = set()
        self._replaced: deque[tuple[float, SharedPath]] = deque()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._last_seen is not None or self._version_file(0).exists()

    def create(self, schema: StructType, adopt: str | None = None) -> Table:
        """Create the table if it does not exist, optionally registering Parquet files in place."""
        if not self.exists():
            initial_version = _Version(schema.jsonValue(), adopt, self._first_buckets)
            self._version_file(0).publish_text(json.dumps(asdict(initial_version)))
        return self

    def add_missing_columns(self, schema: StructType) -> None:
        """Add any columns of ``schema`` that the table lacks, without rewriting data."""
        current_fields = {column.name: column for column in self.schema}
        if set(schema.names) - set(current_fields):
            merged_fields = [
                current_fields.pop(column.name, column) for column in schema
            ]
            with self._next_version() as version:
                version.schema = StructType(
                    [*merged_fields, *current_fields.values()]
                ).jsonValue()

    @property
    def schema(self) -> StructType:
        """The current table schema."""
        return StructType.fromJson(self._latest().schema)

    @property
    def layout(self) -> list[str]:
        """The physical partition columns, including the bucket column if the table is bucketed."""
        return [*self.partition_by, *[BUCKET] * (self._buckets > 1)]

    def note(self, name: str) -> Any:
        """Return the latest commit metadata stored under ``name``, or None."""
        return self._latest().notes.get(name)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of all partitions or the given ones. Later commits are not visible."""
        return self.read_with_layout(partitions).select(self.schema.names)

    def read_with_layout(
        self, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the ``bucket`` column if the table is bucketed."""
        version = self._latest()
        schema = StructType.fromJson(version.schema)
        active_parts = [
            (write_id, name) for name, write_id in version.parts.items() if write_id
        ]
        df = self._scan(schema, active_parts).drop(WRITE)
        if version.adopted:
            adopted_df = self._with_bucket(
                self.spark.read.schema(schema).parquet(version.adopted)
            )
            df = df.unionByName(
                adopted_df.filter(~self.within(map(self._values, version.parts)))
            )
        return df if partitions is None else df.filter(self.within(partitions))

    def after(self, staged: StagedWrite) -> DataFrame:
        """Preview the full table as it would be after committing ``staged``."""
        unchanged_df = self.read_with_layout().filter(~self.within(staged.partitions))
        return staged.rows.unionByName(unchanged_df.select(staged.rows.columns))

    def highest_serial(self) -> int:
        """Return the highest id ever committed, at least 0. Only the first call scans the table."""
        if self._latest().highest_serial is None:
            with self._next_version() as version:
                max_id_df = self.read().agg(F.greatest(F.max(self.serial), F.lit(0)))
                version.highest_serial = max_id_df.first()[0]
        return self._latest().highest_serial

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate that matches the rows in ``partitions``."""
        values_by_prefix = defaultdict(list)
        for partition in partitions:
            if not partition:
                return F.lit(True)
            values_by_prefix[partition[:-1]].append(str(int(partition[-1])))
        conditions = []
        for prefix, values in values_by_prefix.items():
            in_clause = f"{self.layout[len(prefix)]} IN ({', '.join(values)})"
            conditions.append(
                " AND ".join([*filter(None, self._name(prefix).split("/")), in_clause])
            )
        return F.expr(" OR ".join(conditions) or "false")

    def touched_by(self, batch_df: DataFrame) -> list[Partition]:
        """Return the partitions or buckets that the keys in ``batch_df`` map to."""
        partitions_df = self._with_bucket(
            conform_to_schema(batch_df, self.schema)
        ).select(self.layout)
        return list(map(tuple, partitions_df.distinct().collect()))

    def stage(self, df: DataFrame) -> StagedWrite:
        """Conform ``df`` to the table schema and write it, hidden from readers until committed."""
        version = self._latest()
        schema = StructType.fromJson(version.schema)
        write_id = f"{WRITE}={version.number + 1:012d}-{uuid.uuid4().hex}"
        write_dir = self._data / write_id
        self._own_writes.add(write_id)
        observation = Observation()
        metrics = [
            "count(*) AS size",
            f"greatest(max({self.serial or 0}), 0) AS highest_serial",
        ]
        df = self._with_bucket(conform_to_schema(df, schema))
        if self._buckets > 1:
            df = df.hint("rebalance", *self.layout)
        observed_df = df.observe(observation, *map(F.expr, metrics))
        observed_df.write.partitionBy(*self.layout).parquet(str(write_dir))
        pattern = "/".join(f"{column}=*" for column in self.layout)
        names = write_dir.glob(pattern) if pattern else [""]
        staged_df = self._scan(schema, [(write_id, name) for name in names]).select(
            schema.names
        )
        return StagedWrite(
            write_id,
            [self._values(name) for name in names],
            staged_df,
            **observation.get,
        )

    def commit(
        self,
        staged: StagedWrite,
        metadata: Mapping[str, Any] | None = None,
        emptied: Iterable[Partition] = (),
    ) -> None:
        """Atomically overwrite the staged partitions with the staged rows.

        ``metadata`` is saved in the same commit. Partitions in ``emptied`` lose their existing
        rows even if no rows were staged for them.
        """
        partition_writes = dict.fromkeys(emptied) | dict.fromkeys(
            staged.partitions, staged.write
        )
        with self._next_version() as version:
            version.count_in(staged)
            version.notes.update(metadata or {})
            previous_writes = {
                name: version.parts.get(name)
                for name in map(self._name, partition_writes)
            }
            version.parts.update(zip(previous_writes, partition_writes.values()))
        for name, write_id in previous_writes.items():
            if write_id in self._own_writes and write_id != staged.write:
                self._replaced.append(
                    (time.monotonic(), self._data / f"{write_id}/{name}")
                )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the entire table with ``df``."""
        staged = self.stage(df)
        with self._next_version() as version:
            version.count_in(staged)
            version.adopted = None
            version.parts = dict.fromkeys(
                map(self._name, staged.partitions), staged.write
            )

    def merged_with(
        self, batch_df: DataFrame, partitions: Iterable[Partition] | None = None
    ) -> StagedWrite:
        """Stage the result of upserting ``batch_df`` into the given partitions."""
        return self.stage(
            upsert(
                self.read(partitions),
                conform_to_schema(batch_df, self.schema),
                self.key,
            )
        )

    def upsert(self, batch_df: DataFrame) -> Sequence[Partition]:
        """Upsert a batch with unique keys and return the partitions or buckets rewritten.

        The batch is read three times, so materialize it if it is expensive to compute.
        """
        if affected_partitions := self.touched_by(batch_df):
            self.commit(self.merged_with(batch_df, affected_partitions))
        return affected_partitions

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned writes, which can be deleted while no job uses the table."""
        active_writes = set(self._latest().parts.values())
        return [
            f"{self._data}/{write_id}"
            for write_id in self._data.glob("*")
            if write_id not in active_writes
        ]

    def remove_replaced(self, retention_seconds: float) -> None:
        """Delete partitions this instance wrote and replaced at least ``retention_seconds`` ago."""
        while (
            self._replaced
            and self._replaced[0][0] <= time.monotonic() - retention_seconds
        ):
            self._replaced.popleft()[1].remove()

    @cached_property
    def _buckets(self) -> int:
        return self._latest().buckets

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if self._buckets == 1:
            return df
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self._buckets))
        return df.withColumn(BUCKET, bucket.cast(INT))

    def _scan(self, schema: StructType, parts: Sequence[tuple[str, str]]) -> DataFrame:
        """Read the (write id, partition name) pairs, including columns derived from their paths."""
        column_types = {column.name: column.dataType for column in schema}
        read_schema = record(
            **dict.fromkeys(self.layout, INT) | column_types | {WRITE: TEXT}
        )
        if not parts:
            return create_empty_df(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", str(self._data))
        return reader.parquet(
            *(f"{self._data}/{write_id}/{name}" for write_id, name in parts)
        )

    def _name(self, partition: Partition) -> str:
        return "/".join(
            f"{column}={int(value)}" for column, value in zip(self.layout, partition)
        )

    @staticmethod
    def _values(name: str) -> Partition:
        return tuple(int(part.partition("=")[2]) for part in name.split("/") if part)

    def _version_file(self, number: int) -> SharedPath:
        return self._versions / f"{number:012d}.json"

    def _latest(self) -> _Version:
        if self._last_seen is None:
            manifest_names = self._versions.glob("*.json")
            if not manifest_names:
                raise FileNotFoundError(f"no table has been created in {self.folder}")
            number = int(manifest_names[-1].removesuffix(".json"))
            self._last_seen = number, self._version_file(number).read_text()
        number, manifest_json = self._last_seen
        while (next_manifest := self._version_file(number + 1)).exists():
            self._last_seen = number, manifest_json = (
                number + 1,
                next_manifest.read_text(),
            )
        return _Version(**json.loads(manifest_json))

    @contextmanager
    def _next_version(self) -> Iterator[_Version]:
        with self._lock:
            version = self._latest()
            version.number += 1
            yield version
            self._version_file(version.number).publish_text(json.dumps(asdict(version)))
