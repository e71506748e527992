"""Shards records by weighted rendezvous hashing of their keys.

Each (key, shard) pair is scored as ``weight / -ln(u)``, where ``u`` is a hash of the pair, and the
key goes to the highest-scoring shard. Each shard therefore receives keys in proportion to its
weight. Scores are independent of the other shards, so adding a shard only moves records into it,
and removing a shard only moves that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.llm.columns import named, packed, hash_uniform, unpack_rows
from regionlens.operators.ordering import with_row_number
from regionlens.runtime.scratch import materialize

# Either a count of equally weighted shards numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]


def assign_shard(keys: Sequence[str], shards: Shards) -> Column:
    """Return each row's shard id. Rows with equal keys share a shard, and null is a valid key.

    Keys are hashed as strings, so widening an integer column does not change the assignment.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "sharding needs at least one shard, and a positive weight for each"
        )
    candidates = F.arrays_zip(
        F.lit(list(weights)).alias("shard"),
        F.lit(list(map(float, weights.values()))).alias("weight"),
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(candidate: Column) -> Column:
            score = candidate["weight"] / -F.log(
                hash_uniform(key_hash, candidate["shard"])
            )
            return F.struct(score.alias("amount"), candidate["shard"].alias("shard"))

        return F.array_max(F.transform(candidates, score_shard))["shard"]

    # Bind the key hash as a lambda argument so it is computed once rather than once per shard.
    return F.transform(F.array(_key_hash(keys)), select_shard)[0]


def with_shards(df: DataFrame, keys: Sequence[str], shards: Shards) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving a deterministic pseudorandom order; rows with equal keys
    get adjacent slots in input order. Neither a shard nor a key has to fit in one task.
    """
    sharded = packed(
        df,
        shard=assign_shard(keys, shards),
        key_hash=_key_hash(keys),
        arrival=F.monotonically_increasing_id(),
    )
    numbered = with_row_number(
        materialize(sharded), ["key_hash", "arrival"], ["shard"], "slot"
    )
    return unpack_rows(numbered.withColumn("slot", F.col("slot") - 1), "shard", "slot")


def find_moved_rows(
    df: DataFrame, keys: Sequence[str], old_shards: Shards, new_shards: Shards
) -> DataFrame:
    """Return the rows that resharding would move, with ``from_shard`` and ``to_shard`` columns."""
    shard_cols = {
        "from_shard": assign_shard(keys, old_shards),
        "to_shard": assign_shard(keys, new_shards),
    }
    return df.withColumns(shard_cols).filter("from_shard != to_shard")


def write_shards(df: DataFrame, path: str, keys: Sequence[str], shards: Shards) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Large shards span several files."""
    sharded = df.withColumn("shard", assign_shard(keys, shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*(named(key).cast("string") for key in keys))
