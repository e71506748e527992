"""Trains a text quality classifier on labelled documents, and scores or filters a corpus."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.blocks import Columns, with_text_columns
from regionlens.llm.bounded import hash_sample
from regionlens.llm.columns import ROW_COLUMN, named, packed, unpack_rows
from regionlens.llm.convolution import CHUNK, ByteNetwork, split_into_chunks

MAX_EXAMPLES = 8_000
CHUNKS_PER_EXAMPLE = 24
TRAINING_STEPS = 600


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> ByteNetwork:
    """Fit a network on at most ``max_examples`` labelled documents, up to half of them per class.

    Each document contributes at most ``CHUNKS_PER_EXAMPLE`` evenly spaced chunks, which caps the
    sample at 3 KB per document. Text is the only feature. Labels other than 0 and 1, keys with
    conflicting labels, and null keys are ignored; a key with several texts contributes only one.
    With no training examples, the network scores every text as 0.5.
    """
    valid_labels = (
        labels.select(
            named(key).alias("key"), named(label).try_cast("double").alias("label")
        )
        .filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    max_per_class = max_examples // 2
    negatives, positives = (
        hash_sample(
            valid_labels.filter(valid_labels.label == value),
            class_counts.get(value, 0),
            max_per_class,
            valid_labels.key,
        )
        for value in (0, 1)
    )
    labelled = docs.select(named(key).alias("key"), named(text).alias("text"))
    labelled = labelled.join(F.broadcast(negatives.union(positives)), "key")
    examples = (
        with_text_columns(
            labelled, "text", _sample_chunks_evenly, "chunks binary", ["key", "label"]
        )
        .groupBy("key", "label")
        .agg(F.max("chunks").alias("chunks"))
        .toArrow()
        .sort_by("key")
    )
    chunks = examples["chunks"].to_pylist()
    texts = [np.frombuffer(data, np.uint8).reshape(-1, CHUNK) for data in chunks]
    network = ByteNetwork(seed)
    network.fit(texts, examples["label"].to_numpy(), steps, seed)
    return network


def with_quality(
    docs: DataFrame,
    network: ByteNetwork,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus a quality ``score``.

    The score is the predicted probability that the full text is high quality.
    """

    def score_texts(texts: list[bytes]) -> Columns:
        return {"score": network.probabilities(texts)}

    return with_text_columns(docs, text, score_texts, "score double", keep)


def filter_by_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    scored = with_quality(packed(docs, text=named(text)), network, keep=[ROW_COLUMN])
    return unpack_rows(scored.filter(F.col("score") >= min_score))


def _sample_chunks_evenly(texts: list[bytes]) -> Columns:
    chunks = split_into_chunks(texts)
    ends = np.cumsum(chunks.counts)
    indices_per_text = (
        np.linspace(end - count, end - 1, min(count, CHUNKS_PER_EXAMPLE))
        .round()
        .astype(int)
        for count, end in zip(chunks.counts, ends)
    )
    return {"chunks": [chunks.rows[indices].tobytes() for indices in indices_per_text]}
