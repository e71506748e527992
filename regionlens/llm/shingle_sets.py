"""Reduces documents to the distinct shingle sets that are near-duplicate candidates.

All sets are sorted in one global order, rare shingles first. Two similar sets differ in few
shingles, so their prefixes in that order must overlap (prefix filtering; Wang, Li and Feng, 2012).
A set whose prefix shares too few tokens with all other prefixes combined has no near duplicate.
The filter has no false negatives, and excludes most documents from later shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.blocks import Columns, extend_schema, map_blocks, get_payloads
from regionlens.llm.bounded import collect_most_frequent
from regionlens.llm.columns import encode_utf8
from regionlens.llm.verdicts import ROW_HASH_COLUMN, HASH_ROW_BYTES, compute_row_hash
from regionlens.llm.words import (
    GOLDEN_RATIO,
    concat_ranges,
    hash_shingles,
    find_run_starts,
)
from regionlens.operators.joins import LookupTable
from regionlens.runtime.scratch import materialize, materialize_with_metrics
from regionlens.runtime.session import get_shuffle_partitions

# A token packs a shingle's hash in the low bits and its frequency bucket in the four bits above.
HASH_BITS = 59
MAX_FREQUENCY_BUCKET = 15
COMMON_SLOTS = 2**24
MAX_COMMON_SHINGLES = 2**18
COMMON_IN_BLOCK = 3

BLOCK_BYTES = 4 * 2**20
POSTINGS_PER_RANGE = 2**19


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``threshold`` between sets of ``width``-word shingles."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold above 0 and up to 1"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap, and so minimum size, of a set similar to one of ``size``."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def prefix(self, size: int, min_matches: int) -> int:
        """Return the prefix length guaranteed to hold ``min_matches`` tokens of any similar set."""
        return size - self.least_overlap(size) + min_matches

    def witnesses(self, size: int) -> int:
        """Return the number of prefix token matches to require, non-decreasing in ``size``.

        The count is chosen to exceed the overlap caused by chance or by a quoted line.
        """
        return min(self.least_overlap(size), 1 + size // 10)

    def meeting_keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return the blocking keys of a sorted set. Similar sets share at least one key.

        With more matching tokens than buckets, two must share a bucket (pigeonhole principle). The
        keys are therefore pairs of prefix tokens from one bucket, which unrelated texts rarely
        share even in a large corpus. The bucket count depends on the smaller set's size, so keys
        are generated for each power-of-two scale that size can have.
        """
        size, keys = len(tokens), []
        for scale in range(
            self.least_overlap(size).bit_length() - 1, size.bit_length()
        ):
            overlap = self.least_overlap(2**scale)
            num_buckets = min(max((2**scale - overlap) // 2, 1), overlap - 1)
            prefix = tokens[: self.prefix(size, num_buckets + 1)].view(np.uint64)
            if num_buckets:
                prefix = prefix[np.argsort(prefix % num_buckets, kind="stable")]
                ranks = concat_ranges(
                    np.bincount((prefix % num_buckets).view(np.int64))
                )
                right = np.repeat(np.arange(len(prefix)), ranks)
                prefix = (
                    prefix[right - 1 - concat_ranges(ranks)] * GOLDEN_RATIO
                    + prefix[right]
                )
            keys.append(prefix + scale)
        return np.concatenate(keys).view(np.int64)


class ShingleSets:
    """Computes the shingle sets of all documents and applies the prefix filter.

    ``rows`` has each input row's hash, ``n_shingles`` and ``fingerprint``, which is equal for equal
    sets and null for empty ones. ``classes`` has, per fingerprint, the number of ``copies`` and the
    minimum key, ``first``. ``suspects`` has the candidate sets that pass the filter, each with a
    unique ``node`` id.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity, key: str, text: str):
        texts_df = docs.select(
            compute_row_hash(key, text).alias(ROW_HASH_COLUMN),
            encode_utf8(text).alias("text"),
        )
        stats_df, metrics = materialize_with_metrics(
            _collect_shingle_stats(texts_df, similarity),
            postings=F.zeroifnull(F.sum("postings")),
        )
        self.rows = stats_df.filter("token IS NULL").select(
            ROW_HASH_COLUMN, "n_shingles", "fingerprint"
        )
        self.classes = materialize(
            stats_df.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint", "owner", "needed")
            .agg(
                F.min(ROW_HASH_COLUMN).alias(ROW_HASH_COLUMN),
                F.min(f"{ROW_HASH_COLUMN}.key").alias("first"),
                F.count("*").alias("copies"),
            )
        )
        counts_df = (
            stats_df.dropna(subset="token")
            .groupBy("token")
            .agg(F.sum("sets").alias("count"))
        )
        order = _ShingleOrder(
            similarity.width,
            collect_most_frequent(materialize(counts_df), MAX_COMMON_SHINGLES),
        )

        overlap_df = _count_shared_tokens(
            texts_df.select("text"), similarity, order, metrics["postings"]
        )
        candidate_hashes_df = (
            self.classes.join(overlap_df, "owner")
            .filter("shared >= needed")
            .select(ROW_HASH_COLUMN)
        )
        texts_df = (
            LookupTable.of(candidate_hashes_df, [ROW_HASH_COLUMN], HASH_ROW_BYTES)
            .attach(texts_df)
            .select("text")
        )
        candidates_df = _build_full_sets(texts_df, similarity, order)
        self.suspects = materialize(
            candidates_df.withColumn("node", F.monotonically_increasing_id())
        )


class _ShingleOrder:
    """Global shingle ordering, rarest first. The order affects performance but not results."""

    def __init__(self, width: int, frequent_shingles: pa.Table):
        self._width = width
        self._slots = (frequent_shingles["token"].to_numpy() % COMMON_SLOTS).astype(
            np.int32
        )
        buckets = np.log2(frequent_shingles["count"].to_numpy()).clip(
            1, MAX_FREQUENCY_BUCKET
        )
        self._grades = buckets.astype(np.uint8)

    def sets(
        self, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[dict[bytes, np.ndarray]]:
        """Yield each block's distinct sorted sets by fingerprint, skipping blocks with no words."""
        bucket_by_slot = np.zeros(COMMON_SLOTS, np.uint8)
        np.maximum.at(bucket_by_slot, self._slots, self._grades)

        def to_sorted_tokens(hashes: np.ndarray) -> np.ndarray:
            buckets = bucket_by_slot[hashes & (COMMON_SLOTS - 1)].astype(np.int64)
            return np.sort(hashes | buckets << HASH_BITS)

        for block in blocks:
            sets = _hash_sets(get_payloads(block), self._width)
            if distinct_sets := {
                _fingerprint(hashes): hashes for hashes in sets if hashes.size
            }:
                yield {
                    fingerprint: to_sorted_tokens(hashes)
                    for fingerprint, hashes in distinct_sets.items()
                }


def _hash_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    sets = []
    for hashes in hash_shingles(texts, width):
        truncated_hashes = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
        truncated_hashes.sort()
        sets.append(truncated_hashes[find_run_starts(truncated_hashes)])
    return sets


def _fingerprint(hashes: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(hashes) if hashes.size else None


def _owner_id(fingerprint: bytes) -> int:
    """Return a 64-bit id for a set. Collisions can only add false positives to the filter."""
    return int.from_bytes(fingerprint[:8], signed=True)


def _collect_shingle_stats(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Emit, in one pass, a row per document and a row per ``token`` that is frequent in a block."""

    def compute_stats(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            sets = _hash_sets(get_payloads(block), similarity.width)
            fingerprints, sizes = list(map(_fingerprint, sets)), list(map(len, sets))
            yield {
                ROW_HASH_COLUMN: block[ROW_HASH_COLUMN],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
                "owner": [
                    fingerprint and _owner_id(fingerprint)
                    for fingerprint in fingerprints
                ],
                "postings": [
                    similarity.prefix(size, similarity.witnesses(size))
                    for size in sizes
                ],
                # Of two prefixes, the one that ends earlier in the global order has all its
                # required matches in the other, so use the bound for the smallest similar set.
                "needed": [
                    similarity.witnesses(similarity.least_overlap(size))
                    for size in sizes
                ],
            }
            distinct_sets = dict(zip(fingerprints, sets)).values()
            tokens, counts = np.unique(
                np.concatenate(list(distinct_sets)), return_counts=True
            )
            is_frequent = counts >= COMMON_IN_BLOCK
            yield {"token": tokens[is_frequent], "sets": counts[is_frequent]}

    added_fields = (
        "n_shingles long, fingerprint binary, owner long, postings long, needed long, "
        "token long, sets long"
    )
    return map_blocks(
        texts_df,
        compute_stats,
        extend_schema(texts_df, [ROW_HASH_COLUMN], added_fields),
        BLOCK_BYTES,
    )


def _count_shared_tokens(
    texts_df: DataFrame,
    similarity: Similarity,
    order: _ShingleOrder,
    total_postings: int,
) -> DataFrame:
    """Return, per ``owner``, an upper bound on its prefix tokens ``shared`` with other prefixes.

    Tokens are shuffled as arrays, one per block and hash range. Frequent tokens are assumed to be
    shared, so they can be spread across ranges to avoid skew.
    """
    num_ranges = max(
        4 * get_shuffle_partitions(texts_df.sparkSession),
        math.ceil(total_postings / POSTINGS_PER_RANGE),
    )
    range_width = 2**HASH_BITS // num_ranges + 1

    def emit_postings(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for sets in order.sets(blocks):
            prefixes = [
                tokens[
                    : similarity.prefix(len(tokens), similarity.witnesses(len(tokens)))
                ]
                for tokens in sets.values()
            ]
            tokens = np.concatenate(prefixes)
            owners = np.repeat(list(map(_owner_id, sets)), list(map(len, prefixes)))
            range_ids = np.where(
                tokens >> HASH_BITS,
                (owners ^ tokens) % num_ranges,
                tokens // range_width,
            )
            sort_indices = np.argsort(
                range_ids.astype(np.min_scalar_type(num_ranges)), kind="stable"
            )
            starts = find_run_starts(range_ids[sort_indices])
            offsets = np.append(starts, len(tokens)).astype(np.int32)
            yield {
                "range": range_ids[sort_indices[starts]],
                "tokens": pa.ListArray.from_arrays(offsets, tokens[sort_indices]),
                "owners": pa.ListArray.from_arrays(offsets, owners[sort_indices]),
            }

    def count_shared_in_range(postings: pa.Table) -> pa.Table:
        tokens, owners = (
            pc.list_flatten(column).to_numpy() for column in postings.columns[1:]
        )
        sort_indices = np.argsort(tokens)
        tokens = tokens[sort_indices]
        owners = owners[sort_indices]
        starts = find_run_starts(tokens)
        is_shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
            owners, starts
        )
        is_shared = np.repeat(is_shared, np.diff(starts, append=len(tokens)))
        owners, counts = np.unique(
            owners[is_shared | (tokens >= 2**HASH_BITS)], return_counts=True
        )
        return pa.table({"owner": owners, "shared": counts})

    return (
        map_blocks(
            texts_df,
            emit_postings,
            "range long, tokens array<long>, owners array<long>",
            BLOCK_BYTES,
        )
        .repartition(math.ceil(num_ranges / 4), "range")
        .groupBy("range")
        .applyInArrow(count_shared_in_range, "owner long, shared long")
        .groupBy("owner")
        .agg(F.sum("shared").alias("shared"))
    )


def _build_full_sets(
    texts_df: DataFrame, similarity: Similarity, order: _ShingleOrder
) -> DataFrame:
    """Return each set's tokens and the blocking keys that pair it with all similar sets."""

    def build_set_rows(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for sets in order.sets(blocks):
            yield {
                "fingerprint": list(sets),
                "size": list(map(len, sets.values())),
                "keys": list(map(similarity.meeting_keys, sets.values())),
                "tokens": [tokens.tobytes() for tokens in sets.values()],
            }

    schema = "fingerprint binary, size long, keys array<long>, tokens binary"
    return map_blocks(texts_df, build_set_rows, schema)
