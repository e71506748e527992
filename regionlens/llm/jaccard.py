"""Near-duplicate detection via an exact Jaccard join on word shingles, using signature trees.

1. Deduplicate identical sets and prune those that cannot have a near-duplicate
   (:mod:`.shingle_sets`).
2. Similar sets share a blocking key built from their prefixes. Assign all sets that share a key to
   the block of their smallest node, so every similar pair has at least one block in common.
3. Join each block in one task by a dual traversal of its signature tree (:mod:`.signature_tree`),
   returning only enough edges to connect the matches.
4. Split any block too large for one task into random pieces first, which connects most of a large
   duplicate group in linear time. Then compare the sets still outside that group with every piece.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.llm.components import (
    NODE_ROW_BYTES,
    connected_components,
    with_component,
)
from regionlens.llm.shingle_sets import ShingleSets, Similarity
from regionlens.llm.signature_tree import find_spanning_links
from regionlens.llm.verdicts import ROW_HASH_COLUMN, HASH_ROW_BYTES, filter_kept_rows
from regionlens.operators.joins import LookupTable, salted_join
from regionlens.runtime.scratch import materialize, checkpoint_with_metrics
from regionlens.runtime.session import get_shuffle_partitions

PIECE_TOKENS = 2**20
# Per-set overhead in tokens, which limits the number of sets and bitmaps in a piece.
SET_OVERHEAD = 2048

TILE_KEYS = ["block", "row", "column"]
TILE_ROW_BYTES = 80
SETS_PER_TASK = 20_000


class NearDuplicates:
    """Groups documents connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; a
    shorter text forms a single shingle. Shingles are compared by 59-bit hashes. Null or blank texts
    have empty sets and match nothing. Each row is compared by its own text, even if its key is
    duplicated or null; a group's ID is null only if all its keys are null. ``piece_tokens`` limits
    the work per traversal and does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        key: str = "doc_id",
        text: str = "text",
        piece_tokens: int = PIECE_TOKENS,
    ):
        self._docs = docs
        self._key = key
        self._text = text
        similarity = Similarity(width, Fraction(str(threshold)))
        sets = ShingleSets(docs, similarity, key, text)
        assignments = _assign_components(
            sets.suspects, similarity.threshold, piece_tokens
        )
        row_key = F.col(f"{ROW_HASH_COLUMN}.key")
        self._rows = (
            _build_group_id_lookup(sets.classes, assignments)
            .attach(sets.rows, "left")
            .withColumns(
                {"key": row_key, "component_id": F.coalesce("component_id", row_key)}
            )
        )

    def components(self) -> DataFrame:
        """Return each input row's key, ``n_shingles`` and the smallest key in its group."""
        return self._rows.select(
            F.col("key").alias(self._key), "n_shingles", "component_id"
        )

    def documents(self) -> DataFrame:
        """Return the row with the smallest key per group, keeping one per distinct text on ties."""
        verdicts = self._rows.withColumn("kept", F.expr("key <=> component_id"))
        return filter_kept_rows(self._docs, verdicts, self._key, self._text)


def _build_group_id_lookup(classes: DataFrame, assignments: DataFrame) -> LookupTable:
    """Map each duplicated set or near-duplicate candidate to the smallest key in its group."""
    members = materialize(
        assignments.join(classes.select("fingerprint", "first"), "fingerprint")
    )
    min_keys = members.groupBy("component").agg(F.min("first").alias("name"))
    labelled = LookupTable.of(min_keys, ["component"], HASH_ROW_BYTES).attach(members)
    group_ids = (
        labelled.select("fingerprint", "name")
        .union(classes.filter("copies > 1").select("fingerprint", "first"))
        .groupBy("fingerprint")
        .agg(F.min("name").alias("component_id"))
    )
    return LookupTable.of(group_ids, ["fingerprint"], HASH_ROW_BYTES)


def _assign_components(
    sets: DataFrame, threshold: Fraction, piece_tokens: int
) -> DataFrame:
    """Return each set's fingerprint and its ``component``, identified by the smallest node."""
    members = materialize(_block_members(sets))
    piece_counts, metrics = checkpoint_with_metrics(
        members.groupBy("block").agg(
            _pieces(F.sum("load"), F.count("*"), piece_tokens).alias("pieces")
        ),
        blocks=F.count("*"),
        large=F.count_if(F.col("pieces") > 1),
    )
    members = LookupTable(
        piece_counts, ["block"], metrics["blocks"], NODE_ROW_BYTES
    ).attach(members)

    components = connected_components(
        _join_tiles(_build_initial_tiles(members), sets, threshold)
    )
    assignments = with_component(sets.select("fingerprint", "node"), components)
    if metrics["large"]:
        large_block_members = with_component(members.filter("pieces > 1"), components)
        tiles = _build_remaining_tiles(large_block_members, piece_tokens)
        merged = connected_components(_join_tiles(tiles, sets, threshold))
        assignments = with_component(
            assignments.selectExpr("fingerprint", "component AS node"), merged
        )
    return assignments.select("fingerprint", "component")


def _block_members(sets: DataFrame) -> DataFrame:
    """Assign sets to blocks. A duplicate group spans few blocks, however many keys it shares."""
    load = (F.col("size") + SET_OVERHEAD).alias("load")
    postings = sets.select("node", load, F.explode("keys").alias("key"))
    key_blocks = (
        postings.groupBy("key")
        .agg(F.min("node").alias("block"), F.count("*").alias("sets"))
        .filter("sets > 1")
        .drop("sets")
    )
    joined = salted_join(postings, key_blocks, ["key"], "left")
    return joined.filter("block IS NOT NULL").select("block", "node", "load").distinct()


def _pieces(load: Column, num_sets: Column, piece_tokens: int) -> Column:
    return F.least(F.ceil(load / piece_tokens), F.ceil(num_sets / 2))


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Keep small blocks whole and assign each set to two random pieces of its first large block."""
    small_block_tiles = members.filter("pieces = 1").selectExpr(
        "block", "0L", "0L", "node"
    )
    large_block_tiles = (
        members.filter("pieces > 1")
        .groupBy("node")
        .agg(F.min("block").alias("block"), F.min_by("pieces", "block").alias("pieces"))
        .selectExpr("*", "explode(array(0L, 1L)) AS deal")
        .selectExpr("block", "deal", "pmod(xxhash64(node, deal), pieces)", "node")
    )
    tiles = small_block_tiles.union(large_block_tiles).toDF(*TILE_KEYS, "node")
    return tiles.withColumns({"component": F.col("node"), "side": F.lit(False)})


def _build_remaining_tiles(members: DataFrame, piece_tokens: int) -> DataFrame:
    """Build a tile for each pair of a block's pieces, except pairs within its largest component.

    Pieces outside that component (counted in ``strays``) are numbered first.
    """
    largest = F.col("main")
    blocks = (
        members.groupBy("block", "component")
        .agg(F.sum("load").alias("load"), F.count("*").alias("sets"))
        .groupBy("block")
        .agg(
            F.max(F.struct("load", "sets", "component")).alias("main"),
            F.sum("load").alias("load"),
            F.sum("sets").alias("sets"),
        )
        .select(
            "block",
            largest["component"].alias("main"),
            _pieces(largest["load"], largest["sets"], piece_tokens).alias("mains"),
            _pieces(
                F.col("load") - largest["load"],
                F.col("sets") - largest["sets"],
                piece_tokens,
            ).alias("strays"),
        )
        .filter("strays > 0")
    )
    piece_expr = "if(component = main, strays + pmod(hash(node), mains), pmod(hash(node), strays))"
    partners_expr = "sequence(0L, if(component = main, strays, strays + mains) - 1)"
    return (
        LookupTable.of(blocks, ["block"], NODE_ROW_BYTES)
        .attach(members)
        .selectExpr(
            "*", f"{piece_expr} AS piece", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "block",
            "least(piece, partner) AS row",
            "greatest(piece, partner) AS column",
            "node",
            "component",
            "piece > partner AS side",
        )
    )


def _join_tiles(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Run one tree traversal per tile and return the edges (``a``, ``b``) between components."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tokens = [np.frombuffer(data, np.int64) for data in tile["tokens"].to_pylist()]
        groups = tile["component"].to_pylist()
        sides = tile["side"].to_pylist()
        edges = np.array(
            find_spanning_links(tokens, groups, sides, threshold), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tile_lookup = LookupTable.of(tiles, ["node"], TILE_ROW_BYTES)
    return (
        tile_lookup.attach(sets.select("node", "tokens"))
        .repartition(
            max(
                get_shuffle_partitions(sets.sparkSession),
                tile_lookup.size // SETS_PER_TASK,
            ),
            *TILE_KEYS,
        )
        .groupBy(*TILE_KEYS)
        .applyInArrow(join_tile, "a long, b long")
    )
