"""Raw zone storage for API responses, so that downstream jobs never need to refetch them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from regionlens import schemas
from regionlens.functions.labels import json_file_name
from regionlens.functions.times import month_number
from regionlens.operators.rows import create_empty_df
from regionlens.runtime.files import SharedPath
from regionlens.schemas import DATASETS, INT, LONG, TEXT, TIMESTAMP, record

BUNDLE_PREFIX = "extract_all"
MONTH = "month"

SNAPSHOT_SCHEMA = record(
    response_id=LONG,
    run_id=LONG,
    dataset=TEXT,
    ano=INT,
    fetched_at=TIMESTAMP,
    snapshot_name=TEXT,
    body=TEXT,
)
BUNDLE_HEADER_SCHEMA = record(
    run_id=LONG, bundle_name=TEXT, metadata=schemas.BUNDLE_METADATA_SCHEMA
)
SAVED_BUNDLE_SCHEMA = StructType(
    [*BUNDLE_HEADER_SCHEMA, *record(**dict.fromkeys(DATASETS, TEXT))]
)
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Archive:
    """An append-only, file-based table with one row per key.

    Spark only exposes complete files, and :meth:`add` skips existing keys. Adding is therefore
    idempotent: a retry, even after a partial write, fills in missing rows without duplicates.

    Rows are partitioned by the month of the ``dated_by`` timestamp, which must be constant per key.
    Key lookups can then prune partitions, so ingestion does not slow down as the archive grows.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: list[str]
    file_format: str = "json"
    dated_by: str | None = None
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read all rows with the declared schema."""
        if not self._exists():
            return create_empty_df(self.spark, self.schema)
        return self._scan().select(self.schema.names)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the archive."""
        if not self._exists():
            return df
        existing_df = self._scan()
        if self.dated_by:
            month_range = df.select(F.min(self._month()), F.max(self._month())).first()
            existing_df = existing_df.filter(F.col(MONTH).between(*month_range))
        return df.join(existing_df.select(self.key), self.key, "left_anti")

    def add(self, df: DataFrame) -> None:
        """Append the rows whose key is new."""
        self.append(self.missing(df))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates. Their keys must be new."""
        output_df = df.select(self.schema.names)
        partition_columns = list(self.partition_by)
        if self.dated_by:
            output_df = output_df.withColumn(MONTH, self._month())
            partition_columns = [*partition_columns, MONTH]
        self._write(output_df, partition_columns)

    def _write(self, df: DataFrame, partition_columns: list[str]) -> None:
        df.write.save(
            self.folder, self.file_format, "append", partition_columns, **JSON_OPTIONS
        )

    def _exists(self) -> bool:
        return SharedPath(self.spark, self.folder).exists()

    def _scan(self) -> DataFrame:
        read_schema = StructType([*self.schema, StructField(MONTH, INT)])
        return self.spark.read.load(
            self.folder, self.file_format, read_schema, **JSON_OPTIONS
        )

    def _month(self) -> Column:
        return F.zeroifnull(month_number(F.col(self.dated_by)))


class _BundleArchive(Archive):
    """A JSON Lines archive that stores each payload as received, preserving number formatting.

    Tabs and line breaks in a payload can only be whitespace, so they are replaced with spaces and
    tabs delimit the payloads. These are read back as text, with no parser to reformat or reject them.
    """

    def _write(self, df: DataFrame, partition_columns: list[str]) -> None:
        parts = [
            F.regexp_replace(
                F.to_json(F.struct(BUNDLE_HEADER_SCHEMA.names)), r"\}\z", ""
            )
        ]
        for dataset in DATASETS:
            payload = F.regexp_replace(dataset, r"[\t\r\n]", " ")
            parts += [F.lit(f',"{dataset}":'), payload]
        line = F.concat_ws("\t", *parts, F.lit("}"))
        df.select(line, *partition_columns).write.save(
            self.folder, "text", "append", partition_columns
        )
        SharedPath(self.spark, self.folder).change_suffixes("*/part-*", ".txt", ".json")

    def _scan(self) -> DataFrame:
        lines_df = self.spark.read.schema(record(value=TEXT, **{MONTH: INT})).text(
            self.folder
        )
        parts = F.col("parts")
        header = F.from_json(
            F.concat(parts[0], F.lit("}")), BUNDLE_HEADER_SCHEMA
        ).alias("head")
        payloads = [
            F.get(parts, 2 * n).alias(dataset) for n, dataset in enumerate(DATASETS, 1)
        ]
        parsed_df = lines_df.withColumn("parts", F.split("value", "\t")).select(
            header, *payloads, MONTH
        )
        return parsed_df.select("head.*", *DATASETS, MONTH)


class RawZone:
    """Four archives under one root directory.

    ``runs`` stores each run as first started, and ``responses`` stores the result of every request,
    including failures. ``snapshots`` stores the payloads as JSON Lines, partitioned by dataset.
    ``bundles`` stores one JSON line per complete run. Many payloads share a file, because one file
    per payload would create too many small files to list efficiently.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self.runs = Archive(
            spark, f"{root_dir}/runs", schemas.RUNS_SCHEMA, ["run_id"], "parquet"
        )
        self.responses = Archive(
            spark,
            f"{root_dir}/responses",
            schemas.RESPONSES_SCHEMA,
            ["run_id", "dataset"],
            "parquet",
        )
        self.snapshots = Archive(
            spark,
            f"{root_dir}/snapshots",
            SNAPSHOT_SCHEMA,
            ["response_id"],
            dated_by="fetched_at",
            partition_by=["dataset"],
        )
        self.bundles = _BundleArchive(
            spark,
            f"{root_dir}/bundles",
            SAVED_BUNDLE_SCHEMA,
            ["run_id"],
            dated_by="metadata.executado_em",
        )

    def land(self, responses: DataFrame) -> None:
        """Save each response body, unchanged, as a snapshot named by dataset, year and fetch time."""
        snapshot_name = json_file_name(
            F.col("dataset"), F.col("ano"), time=F.col("fetched_at")
        )
        self.snapshots.add(responses.withColumn("snapshot_name", snapshot_name))
