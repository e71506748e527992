"""Exact deduplication using Patricia tries to select a canonical row for each distinct text.

Each input task first combines its duplicates in a trie (a map-side combine), so a frequent text is
shuffled about once per task. Texts are then partitioned by length and content hash, and each
partition's trie compares them byte for byte. A trie that exceeds its memory limit spills whole
subtrees to shared storage, and the next pass repartitions them. Rows are joined to their canonical
row on the text's SHA-256.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    extend_schema,
    map_blocks,
    with_text_columns,
)
from regionlens.llm.columns import named, encode_utf8
from regionlens.llm.patricia import NODE_BYTES, Entry, PatriciaTrie
from regionlens.llm.verdicts import ROW_HASH_COLUMN, filter_kept_rows, compute_row_hash
from regionlens.operators.joins import LookupTable
from regionlens.operators.rows import union_all
from regionlens.runtime.scratch import materialize_with_metrics
from regionlens.runtime.session import get_shuffle_partitions

WHITE_SPACE = b" \t\n\v\f\r"
TRIE_BYTES = 96 * 2**20
# Expected fraction of the memory limit used by a partition's trie.
TRIE_FILL = 0.5
DIGEST_COLUMN = "text_sha256"


class ExactDuplicates:
    """Groups documents whose texts are identical after removing the ASCII bytes in ``ignore``.

    Exactly one row per group is kept: the one with the highest integer ``priority`` (by default,
    the length of the original text), then the smallest key. Null priorities are treated as 0, null
    keys sort last, and remaining ties go to the first row. Null texts are treated as empty.
    ``trie_bytes`` limits the memory of each task's trie and does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        ignore: bytes = WHITE_SPACE,
        priority: Column | None = None,
        key: str = "doc_id",
        text: str = "text",
        trie_bytes: int = TRIE_BYTES,
    ):
        self._docs = docs
        self._key = key
        self._text = text
        priority = F.length(named(text)) if priority is None else priority
        rows = docs.select(
            compute_row_hash(key, text).alias(ROW_HASH_COLUMN),
            named(key).alias("key"),
            F.zeroifnull(priority.cast("long")).alias("priority"),
            F.lit(1).cast("long").alias("copies"),
            encode_utf8(text).alias("content"),
        )
        members, total_bytes = _build_members(rows, ignore)
        merged = _merge_in_tasks(rows.drop(ROW_HASH_COLUMN), ignore, trie_bytes)
        self._verdicts = _mark_duplicates(
            members, _owners(merged, total_bytes, trie_bytes)
        )

    def verdicts(self) -> DataFrame:
        """Return each input row's key, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
        key = F.col("key").alias(self._key)
        return self._verdicts.select(
            key, "keep_id", "group_size", "kept", DIGEST_COLUMN
        )

    def documents(self) -> DataFrame:
        """Return the deduplicated documents with all their columns."""
        duplicate_verdicts = self._verdicts.filter("group_size > 1")
        return filter_kept_rows(self._docs, duplicate_verdicts, self._key, self._text)


def _build_members(rows: DataFrame, ignore: bytes) -> tuple[DataFrame, int]:
    """Return numbered rows with digests in place of texts, and the total trie size estimate."""

    def compute_digests(texts: list[bytes]) -> Columns:
        contents = [text.translate(None, ignore) for text in texts]
        return {
            DIGEST_COLUMN: list(map(_digest, contents)),
            "bytes": list(map(len, contents)),
        }

    added_schema = f"{DIGEST_COLUMN} string, bytes long"
    members = with_text_columns(
        rows,
        "content",
        compute_digests,
        added_schema,
        [ROW_HASH_COLUMN, "key", "priority"],
    )
    members, metrics = materialize_with_metrics(
        members.withColumn("arrival", F.monotonically_increasing_id()),
        bytes=F.zeroifnull(F.sum(F.col("bytes") + NODE_BYTES)),
    )
    return members, metrics["bytes"]


def _merge_in_tasks(rows: DataFrame, ignore: bytes, trie_bytes: int) -> DataFrame:
    def merge_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
        trie = PatriciaTrie()
        for content, owner, copies in _read_entries(blocks):
            trie.insert(Entry(content.translate(None, ignore), owner, copies))
            if trie.held_bytes > trie_bytes:
                yield from trie.entries()
                trie = PatriciaTrie()
        yield from trie.entries()

    return map_blocks(
        rows, lambda blocks: _write_entries(merge_partition(blocks)), rows.schema
    )


def _owners(entries: DataFrame, total_bytes: int, trie_bytes: int) -> DataFrame:
    """Return the digest, canonical row and size of every group with two or more rows."""

    def deduplicate_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trie = PatriciaTrie()
        yield from _write_entries(
            _insert_with_spill(trie, _read_entries(blocks), trie_bytes)
        )
        for columns in _write_entries(
            entry for entry in trie.entries() if entry.copies > 1
        ):
            yield {
                **columns,
                "content": None,
                DIGEST_COLUMN: list(map(_digest, columns["content"])),
            }

    entry_columns, resolved = entries.columns, []
    schema = extend_schema(entries, entry_columns, f"{DIGEST_COLUMN} string")
    for iteration in itertools.count():
        min_partitions = math.ceil(total_bytes / (TRIE_FILL * trie_bytes))
        num_partitions = max(
            get_shuffle_partitions(entries.sparkSession), min_partitions
        )
        partitioned = entries.repartition(
            num_partitions, F.length("content"), F.xxhash64(F.lit(iteration), "content")
        )
        result, spill_metrics = materialize_with_metrics(
            map_blocks(partitioned, deduplicate_partition, schema),
            bytes=F.sum(F.length("content") + NODE_BYTES),
        )
        resolved.append(result.filter(F.col(DIGEST_COLUMN).isNotNull()).drop("content"))
        if not spill_metrics["bytes"]:
            break
        entries = result.filter("content IS NOT NULL").select(entry_columns)
        total_bytes = spill_metrics["bytes"]
    renames = {"key": "keep_id", "priority": "keep_priority", "copies": "group_size"}
    return union_all(resolved).withColumnsRenamed(renames)


def _insert_with_spill(
    trie: PatriciaTrie, entries: Iterable[Entry], trie_bytes: int
) -> Iterator[Entry]:
    """Insert entries into the trie, yielding those that belong to spilled subtrees."""
    for entry in entries:
        if not trie.insert(entry):
            yield entry
        elif trie.held_bytes > trie_bytes:
            yield from trie.spill(down_to=trie_bytes * 3 // 4)


def _mark_duplicates(members: DataFrame, canonical_rows: DataFrame) -> DataFrame:
    matches_canonical = F.expr("key <=> keep_id AND priority = keep_priority")
    winners = (
        LookupTable.of(canonical_rows, [DIGEST_COLUMN])
        .attach(members)
        .filter(matches_canonical)
        .groupBy(DIGEST_COLUMN, "keep_id", "group_size")
        .agg(F.min("arrival").alias("winner"))
    )
    is_unique = F.col("winner").isNull()
    dedup_cols = {
        "keep_id": F.when(is_unique, F.col("key")).otherwise(F.col("keep_id")),
        "group_size": F.coalesce("group_size", F.lit(1)),
        "kept": is_unique | (F.col("arrival") == F.col("winner")),
    }
    return (
        LookupTable.of(winners, [DIGEST_COLUMN])
        .attach(members, "left")
        .withColumns(dedup_cols)
    )


def _digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _read_entries(blocks: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    """Convert rows to trie entries with sort keys that order the canonical row first."""
    for block in blocks:
        for key, priority, copies, content in zip(*block.to_pydict().values()):
            yield Entry(content, (-priority, key is None, key), copies)


def _write_entries(entries: Iterable[Entry]) -> Iterator[Columns]:
    def to_columns(block: list[Entry]) -> Columns:
        contents, owners, copies = zip(*block)
        ranks, _, keys = zip(*owners)
        priorities = [-rank for rank in ranks]
        return {
            "key": keys,
            "priority": priorities,
            "copies": copies,
            "content": contents,
        }

    block, size = [], 0
    for entry in entries:
        block.append(entry)
        if (size := size + len(entry.content) + NODE_BYTES) > BLOCK_BYTES:
            yield to_columns(block)
            block, size = [], 0
    if block:
        yield to_columns(block)
