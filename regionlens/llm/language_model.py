"""Trains a causal self-attention model on a whole corpus, and scores texts with it.

Training runs one epoch of local SGD over all tokens: in each phase, every task starts from the same
weights and trains on its own partition, then Spark averages the weight deltas. Phases grow
fourfold, so the weights stabilize before tasks run many steps without synchronizing. Only token
counts and weights are collected to the driver, and both are bounded by the vocabulary size.
"""

from __future__ import annotations

import copy
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.adam import Adam, Weights
from regionlens.llm.attention import WINDOWS_PER_SEGMENT, AttentionModel, ModelShape
from regionlens.llm.blocks import (
    Columns,
    map_blocks,
    get_payloads,
    with_task_columns,
    with_text_columns,
)
from regionlens.llm.columns import hash_uniform
from regionlens.llm.subwords import SubwordEncoder
from regionlens.llm.word_cache import BLOCK_BYTES

SUBWORD_IDS_COLUMN = "subword_ids"
# Cumulative fraction of the training texts processed by the end of each phase.
PHASE_ENDS = (1 / 64, 1 / 16, 1 / 4, 1)
LEARNING_RATE = 0.02
WARMUP_STEPS = 200
FIRST_BATCH, LARGEST_BATCH = 16, 256
WEIGHTS_PER_ROW = 16


def with_subword_ids(
    docs: DataFrame,
    encoder: SubwordEncoder,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``subword_ids`` for training and scoring."""

    def encode(blocks: Iterator[list[bytes]]) -> Iterator[Columns]:
        return ({SUBWORD_IDS_COLUMN: ids} for ids in encoder.encode(blocks))

    return with_task_columns(
        docs, text, encode, f"{SUBWORD_IDS_COLUMN} binary", keep, BLOCK_BYTES
    )


def train_model(
    encoded: DataFrame,
    encoder: SubwordEncoder,
    shape: ModelShape = ModelShape(),
    seed: int = 0,
) -> AttentionModel:
    """Train on all rows of ``encoded``, which is read once per phase and should be materialized.

    Duplicate rows contribute once per occurrence. Empty input gives a uniform token distribution.
    The weights depend slightly on the partitioning; a retried task produces the same delta.
    """
    texts = encoded.select(SUBWORD_IDS_COLUMN)
    is_word_start = np.append(encoder.starts_word, True)
    model = AttentionModel(_count_tokens(texts, encoder), is_word_start, shape, seed)
    split_key = hash_uniform(F.lit(seed), F.col(SUBWORD_IDS_COLUMN))
    steps = 0
    for start, end in itertools.pairwise((0, *PHASE_ENDS)):
        steps += _train_phase(
            texts.where((start <= split_key) & (split_key < end)), model, encoder, steps
        )
    return model


def with_log_probability(
    encoded: DataFrame,
    model: AttentionModel,
    encoder: SubwordEncoder,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus ``score`` (the text's log10 probability) and ``n_subwords``.

    Both include the end-of-text token, so an empty text is scored on that token alone.
    """

    def score(packed: list[bytes]) -> Columns:
        texts = encoder.unpack(packed)
        token_counts = [len(ids) + 1 for ids in texts]
        return {"score": model.log10_probabilities(texts), "n_subwords": token_counts}

    return with_text_columns(
        encoded, SUBWORD_IDS_COLUMN, score, "score double, n_subwords long", keep
    )


def _count_tokens(texts: DataFrame, encoder: SubwordEncoder) -> np.ndarray:
    """Count the occurrences of each token ID. The last element counts end-of-text tokens."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(encoder.size + 1, np.int64)
        for block in blocks:
            ids = np.concatenate(encoder.unpack(get_payloads(block)))
            counts += np.append(
                np.bincount(ids, minlength=encoder.size), block.num_rows
            )
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    totals = (
        map_blocks(texts, count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(encoder.size + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _train_phase(
    texts: DataFrame, model: AttentionModel, encoder: SubwordEncoder, start_step: int
) -> int:
    """Apply the step-weighted mean of the task deltas in place. Return the mean steps per task."""

    def train_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_model = copy.deepcopy(model)
        rng = np.random.default_rng(start_step)
        optimizer = Adam(local_model.weights)
        step = start_step
        for block in blocks:
            rows = local_model.stretches(encoder.unpack(get_payloads(block))).rows
            remaining = rng.permutation(len(rows))
            while remaining.size:
                num_windows = min(FIRST_BATCH + step // 8, LARGEST_BATCH)
                batch, remaining = np.split(
                    remaining, [num_windows // WINDOWS_PER_SEGMENT]
                )
                gradients, ids = local_model.gradients(rows[batch])
                learning_rate = LEARNING_RATE / math.sqrt(1 + step / WARMUP_STEPS)
                optimizer.step(gradients, learning_rate, {"embedding": ids})
                step += 1
        if steps := step - start_step:
            delta = _weights_to_rows(local_model.weights) - _weights_to_rows(
                model.weights
            )
            changed = np.flatnonzero(delta.any(axis=1))
            weighted = {
                f"change{i}": steps * delta[changed, i] for i in range(WEIGHTS_PER_ROW)
            }
            yield {"row": changed, "steps": np.full(len(changed), steps), **weighted}

    delta_cols = [f"change{i}" for i in range(WEIGHTS_PER_ROW)]
    schema = ", ".join(
        ["row long", "steps long", *(f"{name} double" for name in delta_cols)]
    )
    sums = (
        map_blocks(texts, train_partition, schema)
        .groupBy("row")
        .agg(
            F.count("*").alias("tasks"),
            *(F.sum(n).alias(n) for n in ["steps", *delta_cols]),
        )
        .toArrow()
        .to_pandas()
    )
    if sums.empty:
        return 0
    # Every task updates the output layer, so the largest sums are the totals over all tasks.
    updated = _weights_to_rows(model.weights)
    updated[sums["row"]] += sums[delta_cols].to_numpy() / sums["steps"].max()
    ends = np.cumsum([param.size for param in model.weights.values()])
    for param, values in zip(model.weights.values(), np.split(updated.ravel(), ends)):
        param[...] = values.reshape(param.shape)
    return int(sums["steps"].max() // sums["tasks"].max())


def _weights_to_rows(weights: Weights) -> np.ndarray:
    flat = np.concatenate(
        [param.ravel() for param in weights.values()], dtype=np.float64
    )
    return np.pad(flat, (0, -len(flat) % WEIGHTS_PER_ROW)).reshape(-1, WEIGHTS_PER_ROW)
