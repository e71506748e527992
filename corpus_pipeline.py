"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the last preserve the
columns of ``docs``. ``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables.
Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlens.llm import bpe, queries
from regionlens.llm.exact_dedup import ExactDuplicates
from regionlens.llm.jaccard import NearDuplicates
from regionlens.llm.mixing import Mix
from regionlens.llm.quality import filter_by_quality
from regionlens.llm.tokenizer import Vocabulary
from regionlens.runtime.scratch import materialize
from regionlens.runtime.session import spread


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``; keep all if there are no labels."""
    return filter_by_quality(spread(docs), queries.quality_classifier(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return ExactDuplicates(docs).documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    return NearDuplicates(docs, width=5, threshold=0.8).documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, using each document at most twice with its id."""
    return Mix(docs, queries.RECIPE).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``n_tokens`` and its packed BPE ``ids``."""
    vocabulary = Vocabulary(queries.resolve_tokenizer_path(queries.BPE_FILE))
    passthrough_cols = [name for name in docs.columns if name != "text"]
    return bpe.encode(spread(docs), vocabulary, keep=passthrough_cols)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_near_duplicates", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
