"""Mixes sources to target weights by Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source gets a word budget and is first repeated for as many full epochs as fit. To fill the
remainder, each document gets a sampling key: an exponential variate divided by its quality weight.
Documents are selected in key order until their cumulative size is closest to the remaining budget.
This is weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Only keys and sizes are sorted, in slices, so a large source is distributed across many tasks. The
result is one cutoff key per source, which selects documents without shuffling their text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.llm.columns import named, packed, hash_uniform, unpack_rows, word_count
from regionlens.operators.joins import LookupTable
from regionlens.operators.ordering import with_row_number, with_running_total
from regionlens.runtime.scratch import checkpoint, materialize, checkpoint_with_metrics

SYMBOL_PATTERN = r"[!#$%&*+<=>@^_|~]"
SYMBOL_PENALTY = 50
MIN_QUALITY = 1e-9

# Null-safe join and sort key: the null source is treated as a separate source and sorts last.
SOURCE_KEYS = ["unnamed", "source"]


@dataclass(frozen=True)
class Recipe:
    """Configures how much data to sample from each source.

    ``weights`` maps sources to weights; omitted sources are excluded. A sequence is assigned
    round-robin to the sources in code point order, null last. The total budget is ``share`` times
    the corpus size. Each source is capped at ``max_epochs`` times its own size, and any excess
    budget is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = [*weights, self.share, self.max_epochs]
        if not self.weights or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "a recipe needs weights, and only finite numbers of 0 or more"
            )


def prose_weight(text: str) -> Column:
    """Return a cheap quality weight: 1 for plain prose, decreasing with symbol density."""
    symbol_count = F.regexp_count(named(text), F.lit(SYMBOL_PATTERN))
    density = F.zeroifnull(F.try_divide(symbol_count, F.octet_length(named(text))))
    return 1 / (1 + SYMBOL_PENALTY * density)


class Mix:
    """A deterministic data mix sampled from ``docs`` according to ``recipe``.

    ``size`` defaults to the word count and ``quality`` to :func:`prose_weight`. A null or negative
    size counts as 0, and a source of size 0 contributes nothing. Documents whose quality is null,
    NaN or not positive are sampled last. Rows with the same sampling key, such as duplicates, are
    selected or skipped together. Documents are never truncated, so a source misses its target by at
    most half the size of the document (including its duplicates) at the cutoff.
    """

    def __init__(
        self,
        docs: DataFrame,
        recipe: Recipe,
        size: Column | None = None,
        quality: Column | None = None,
        key: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        size = word_count(text) if size is None else size
        quality = prose_weight(text) if quality is None else quality
        weight = F.greatest(
            F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
        )
        self._docs, self._key = docs, key
        self._drawn = {
            "unnamed": named(source).isNull(),
            "source": F.coalesce(named(source).cast("string"), F.lit("")),
            "draw": -F.log(hash_uniform(F.lit(recipe.seed), named(key), named(text)))
            / weight,
        }
        self._draws = materialize(
            docs.select(
                named(key).alias("key"),
                F.greatest(size.cast("long"), F.lit(0)).alias("size"),
                *(column.alias(name) for name, column in self._drawn.items()),
            )
        )
        self._quotas = _quotas(self._draws, recipe)

    def plan(self) -> DataFrame:
        """Return each input row's size, source size and target, sampled size and copy count."""
        return self._quotas.attach(self._draws).select(
            F.col("key").alias(self._key),
            "size",
            "source_size",
            "target",
            (F.col("size") * _copy_count()).alias("taken"),
            _copy_count().alias("copies"),
            F.when(~F.col("unnamed"), F.col("source")).alias("source"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled input rows, each repeated according to its copy count."""
        df = self._quotas.attach(packed(self._docs, **self._drawn))
        return unpack_rows(
            df.withColumn("copy", F.explode(F.array_repeat(F.lit(0), _copy_count())))
        )


def _copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)


def _quotas(sampling_keys: DataFrame, recipe: Recipe) -> LookupTable:
    """Compute each source's size, target, full epoch count and partial-epoch cutoff key."""
    key_sizes = materialize(
        sampling_keys.groupBy(*SOURCE_KEYS, "draw").agg(F.sum("size").alias("size"))
    )
    sources = key_sizes.groupBy(*SOURCE_KEYS).agg(F.sum("size").alias("source_size"))
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int")
    targets = LookupTable.of(
        _with_targets(sources, recipe).withColumn("epochs", epochs), SOURCE_KEYS
    )

    remaining_budget = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = (
        targets.attach(
            with_running_total(
                key_sizes, "so_far", F.col("size"), ["draw"], SOURCE_KEYS
            )
        )
        .filter(F.col("so_far") - F.col("size") / 2 < remaining_budget)
        .groupBy(*SOURCE_KEYS)
        .agg(F.max("draw").alias("cutoff"))
    )
    return LookupTable.of(targets.table.join(cutoffs, SOURCE_KEYS, "left"), SOURCE_KEYS)


def _with_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate targets by water-filling: equal words per unit of weight, up to each source's cap.

    Sources saturate in order of cap / weight. Each prefix of saturated sources implies a candidate
    level at which the others share the remaining budget; the maximum is the actual water level.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(recipe.max_epochs)).otherwise(
        0.0
    )
    sources, totals = checkpoint_with_metrics(
        _with_weights(sources, recipe.weights).withColumn("cap", cap),
        size=F.zeroifnull(F.sum("source_size")),
        weight=F.zeroifnull(F.sum(weight)),
    )
    order_by = ["full_at", *SOURCE_KEYS]
    active_sources = sources.filter(weight > 0).withColumn(
        "full_at", F.col("cap") / weight
    )
    active_sources = checkpoint(
        with_running_total(active_sources, "caps", F.col("cap"), order_by)
    )
    active_sources = with_running_total(active_sources, "weights", weight, order_by)
    remaining_budget = recipe.share * totals["size"] - (F.col("caps") - F.col("cap"))
    remaining_weight = F.greatest(totals["weight"] - F.col("weights") + weight, weight)
    level = active_sources.agg(
        F.zeroifnull(F.max(remaining_budget / remaining_weight))
    ).first()[0]
    return sources.select(
        *SOURCE_KEYS, "source_size", F.least("cap", weight * level).alias("target")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        weight_map = F.map_from_arrays(
            F.lit(names).cast("array<string>"),
            F.lit([float(weights[name]) for name in names]).cast("array<double>"),
        )
        weight = F.when(F.col("unnamed"), float(weights.get(None, 0))).otherwise(
            F.zeroifnull(F.try_element_at(weight_map, F.col("source")))
        )
        return sources.withColumn("weight", weight)
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    numbered = with_row_number(checkpoint(sources), SOURCE_KEYS, name="place")
    return numbered.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), weight_idx)
    )
