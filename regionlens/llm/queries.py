"""Runs each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Vocabulary files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.llm import bpe, language_model, licences, quality, warc
from regionlens.llm.columns import in_fold, encode_utf8
from regionlens.llm.convolution import ByteNetwork
from regionlens.llm.exact_dedup import ExactDuplicates
from regionlens.llm.jaccard import NearDuplicates
from regionlens.llm.licence_templates import BASE_PHRASES
from regionlens.llm.mixing import Mix, Recipe
from regionlens.llm.neighbours import VectorIndex
from regionlens.llm.sharding import assign_shard, with_shards
from regionlens.llm.subwords import SubwordEncoder
from regionlens.llm.tokenizer import Vocabulary
from regionlens.llm.unigrams import UnigramModel
from regionlens.llm.verdicts import ROW_HASH_COLUMN, compute_row_hash
from regionlens.operators.joins import LookupTable
from regionlens.runtime.files import SharedPath
from regionlens.runtime.scratch import materialize, create_scratch_path
from regionlens.runtime.session import spread
from regionlens.sources.tables import table_path

RECIPE = Recipe(weights=(5, 2, 1), share=1.5, max_epochs=2)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUERY_SAMPLE_INTERVAL = 100
BPE_FILE = "word_bpe_49k.json"
SUBWORD_FILE = "byte_bpe_multi_50k.tiktoken"

# (number of folds, fold held out from training)
LANGUAGE_HOLD_OUT = (7, 2)
QUALITY_HOLD_OUT = (3, 1)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file, which only needs to exist on the submitting machine."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_classifier(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *QUALITY_HOLD_OUT)
    )
    return quality.train_classifier(read_corpus(spark, data_dir), labels)


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, up to two epochs."""
    return Mix(read_corpus(spark, sf_dir), RECIPE).plan()


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard if one is added."""
    docs = read_corpus(spark, sf_dir).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = assign_shard(["doc_id"], SHARDS + 1)
    return with_shards(docs, ["doc_id"], SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is divisible by 100."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    return VectorIndex(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k=10
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return NearDuplicates(
        read_corpus(spark, sf_dir), width=4, threshold=0.85
    ).components()


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the longest in its exact-duplicate group, ignoring whitespace."""
    return ExactDuplicates(read_corpus(spark, sf_dir)).verdicts()


def licence_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence labels, from the three base phrases and from all matches.

    The score is the best match's score, or 0 if there are no matches.
    """
    scanned = licences.scan_licences(read_corpus(spark, sf_dir), keep=["doc_id"])
    matches = F.col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        licences.format_labels(base_matches).alias("base_labels"),
        licences.format_labels(matches).alias("labels"),
        F.zeroifnull(F.array_max(matches["score"])).alias("score"),
    )


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages as WARC with payload deduplication, then read back and return the records."""
    pages = read_corpus(spark, sf_dir, "pages")
    archive_dir = create_scratch_path(spark, "archives")
    warc.write_archives(pages, archive_dir)
    SharedPath(spark, archive_dir).remove_on_exit()

    def parse_page_id(header: str) -> Column:
        value = F.try_element_at("headers", F.lit(header.lower()))
        return value.cast(pages.schema["page_id"].dataType)

    corruption_error = F.raise_error(F.concat_ws(" ", "damage", F.lit("in"), "file"))
    record_type = F.when(F.col("damage").isNull(), F.col("record_type")).otherwise(
        corruption_error
    )
    return warc.read_archives(spark, archive_dir, with_payloads=False).select(
        parse_page_id(warc.PAGE_KEY_HEADER).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        record_type.alias("record_type"),
        parse_page_id(warc.REFERS_TO_KEY_HEADER).alias("refers_to"),
    )


def language_model_scores(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under an attention model and a unigram baseline.

    Both are trained on six of the seven folds. ``n_subwords`` includes the end-of-text token, so
    ``10 ** (-score / n_subwords)`` is the attention model's perplexity.
    """
    encoder = SubwordEncoder(resolve_tokenizer_path(SUBWORD_FILE, tokenizer_dir))
    docs = spread(read_corpus(spark, sf_dir)).select(
        compute_row_hash("doc_id", "text").alias(ROW_HASH_COLUMN),
        in_fold("doc_id", *LANGUAGE_HOLD_OUT).alias("held_out"),
        "text",
    )
    unigrams = UnigramModel(docs.filter("NOT held_out"))
    baseline = LookupTable.of(
        unigrams.scores(docs, [ROW_HASH_COLUMN]), [ROW_HASH_COLUMN]
    )

    encoded = materialize(
        language_model.with_subword_ids(
            docs, encoder, keep=[ROW_HASH_COLUMN, "held_out"]
        )
    )
    model = language_model.train_model(encoded.filter("NOT held_out"), encoder)
    scored = language_model.with_log_probability(
        encoded, model, encoder, [ROW_HASH_COLUMN, "held_out"]
    )
    return baseline.attach(materialize(scored), "left").select(
        F.col(f"{ROW_HASH_COLUMN}.key").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = spread(read_corpus(spark, sf_dir))
    network = quality_classifier(spark, sf_dir)
    return quality.with_quality(docs, network, keep=["doc_id"]).select(
        "doc_id",
        in_fold("doc_id", *QUALITY_HOLD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    docs = spread(read_corpus(spark, sf_dir))
    return bpe.encode(docs, vocabulary, keep=["doc_id"], round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
