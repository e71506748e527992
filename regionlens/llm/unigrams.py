"""A word unigram model with add-one smoothing, used as a baseline for language model scores.

All words in the training texts are counted. Frequent words go in a bounded table that is looked up
map-side. Only rare words are shuffled to join with their counts, so that join has no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.blocks import Columns, map_blocks, get_payloads, with_task_columns
from regionlens.llm.bounded import collect_most_frequent
from regionlens.llm.columns import encode_utf8
from regionlens.llm.words import hash_words
from regionlens.runtime.scratch import materialize, materialize_with_metrics

MAX_FREQUENT_WORDS = 2**19
WORDS_PER_FLUSH = 2**22


class UnigramModel:
    """Token counts from ``training_df``: ASCII-lowercased words, plus one end token per text.

    Words are identified by 64-bit hashes. ``max_frequent_words`` has no effect on results.
    """

    def __init__(
        self,
        training_df: DataFrame,
        text: str = "text",
        max_frequent_words: int = MAX_FREQUENT_WORDS,
    ):
        partial_counts_df = map_blocks(
            training_df.select(encode_utf8(text)), _count_words, "word long, count long"
        )
        counts_df, self._totals = materialize_with_metrics(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
            tokens=F.zeroifnull(F.sum("count")),
            distinct=F.count("*"),
            ends=F.zeroifnull(F.sum(F.when(F.col("word").isNull(), F.col("count")))),
        )
        self._counts = counts_df.where("word IS NOT NULL")
        self._frequent = collect_most_frequent(self._counts, max_frequent_words)
        self.tokens: int = self._totals["tokens"]

    def scores(
        self, docs: DataFrame, key_columns: Sequence[str], text: str = "text"
    ) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``base_score`` for each distinct key.

        Rows with the same ``key_columns`` must have the same text. The score sums
        log10((count + 1) / (total tokens + distinct tokens + 1)) over the text's tokens.
        """
        frequent_words = self._frequent
        eos_count = self._totals["ends"]

        def score_frequent_words(blocks: Iterator[list[bytes]]) -> Iterator[Columns]:
            word_index = pd.Index(frequent_words["word"].to_numpy())
            log_counts = np.append(np.log10(frequent_words["count"].to_numpy() + 1), 0)
            for texts in blocks:
                words, offsets = hash_words(texts)
                positions = word_index.get_indexer(words)
                sizes = np.diff(offsets)
                doc_indices = np.repeat(np.arange(len(texts)), sizes)
                rare_indices = np.flatnonzero(positions < 0)
                rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
                yield {
                    "n_tokens": sizes + 1,
                    "known": sizes - np.diff(rare_offsets) + (eos_count > 0),
                    "logs": np.bincount(doc_indices, log_counts[positions], len(texts))
                    + np.log10(eos_count + 1),
                    "rare": pa.ListArray.from_arrays(rare_offsets, words[rare_indices]),
                }

        added_fields = "n_tokens long, known long, logs double, rare array<long>"
        partial_df = with_task_columns(
            docs, text, score_frequent_words, added_fields, key_columns
        )
        partial_df = partial_df.dropDuplicates(list(key_columns))
        partial_df = materialize(
            partial_df.withColumn("number", F.monotonically_increasing_id())
        )
        rare_scores_df = (
            partial_df.select("number", F.explode("rare").alias("word"))
            .join(self._counts, "word")
            .groupBy("number")
            .agg(
                F.count("*").alias("rare_known"),
                F.expr("sum(log10(count + 1)) AS rare_logs"),
            )
        )
        log_denominator = F.log10(F.lit(self.tokens + self._totals["distinct"] + 1))
        log_count_sum = F.col("logs") + F.zeroifnull("rare_logs")
        return partial_df.join(rare_scores_df, "number", "left").select(
            *key_columns,
            "n_tokens",
            (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
            (log_count_sum - F.col("n_tokens") * log_denominator).alias("base_score"),
        )


def _count_words(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial word counts. A null word represents the end-of-text token."""

    def aggregate_counts(hashes: list[np.ndarray]) -> Columns:
        return dict(
            zip(
                ("word", "count"), np.unique(np.concatenate(hashes), return_counts=True)
            )
        )

    buffer: list[np.ndarray] = []
    for block in blocks:
        yield {"count": [block.num_rows]}
        buffer.append(hash_words(get_payloads(block)).hashes)
        if sum(map(len, buffer)) > WORDS_PER_FLUSH:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)
