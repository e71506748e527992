"""Tests for attention model causality, normalization and training, and exact unigram scores."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from regionlens.llm import exponentials, language_model, queries
from regionlens.llm.attention import WINDOWS_PER_SEGMENT, AttentionModel, ModelShape
from regionlens.llm.exponentials import scaled_exp2_inplace
from regionlens.llm.subwords import SubwordEncoder
from regionlens.llm.unigrams import UnigramModel
from regionlens.runtime.scratch import materialize
from tests.llm import corpus
from tests.support.tables import create_df, collect_sorted_tuples

SMALL_SHAPE = ModelShape(window=12, stride=4, width=4, hidden=5, classes=5)


@pytest.fixture
def model():
    """A model with nine tokens plus end-of-sequence, and random double-precision weights."""
    model = AttentionModel(np.arange(10.0), np.arange(10) % 2, SMALL_SHAPE)
    rng = np.random.default_rng(0)
    model.weights = {
        name: rng.normal(size=value.shape) for name, value in model.weights.items()
    }
    return model


def next_token_probabilities(model, context):
    """Run a reference forward pass for a single position."""
    weights = model.weights
    embeddings = model.weights["embedding"][context]
    position_bias = weights["position"][: len(context)][::-1]
    attention = np.exp2(
        embeddings @ (embeddings[-1] @ weights["query"]) + position_bias
    )
    features = np.append(embeddings[-1], attention @ embeddings / attention.sum())
    hidden = np.maximum(features @ weights["hidden"], 0)
    exp_logits = np.exp2(weights["output"] @ hidden + weights["bias"])
    return (exp_logits[model._classes] / exp_logits.sum() * np.exp(model._log_shares))[
        :-1
    ]


def reference_unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*corpus.tokenize_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in [*corpus.tokenize_words(text), None]]
        score = sum(math.log10((count + 1) / denominator) for count in token_counts)
        yield len(token_counts), sum(map(bool, token_counts)), pytest.approx(score)


def test_overlapping_windows_score_each_token_once_from_preceding_context(model):
    texts = [
        np.random.default_rng(size).integers(9, size=size)
        for size in (0, 1, 3, 4, 5, 1_100)
    ]
    for ids, score in zip(texts, model.log10_probabilities(texts)):
        padded, expected = [*[10] * 9, *ids, 9], 0
        for pos in range(len(ids) + 1):
            probabilities = next_token_probabilities(
                model, padded[pos - pos % 4 : pos + 9]
            )
            assert probabilities.sum() == pytest.approx(1)
            expected += math.log10(probabilities[padded[pos + 9]])
        assert score == pytest.approx(expected)


def test_gradients_match_finite_differences(model):
    texts = [np.arange(50) % 9, np.array([3])]
    rng = np.random.default_rng(1)
    segments = model.stretches(texts).rows
    gradients, ids = model.gradients(segments)
    num_positions = len(segments) * WINDOWS_PER_SEGMENT * SMALL_SHAPE.stride

    def compute_loss():
        return -model.log10_probabilities(texts).sum() * math.log(10) / num_positions

    for name, gradient in gradients.items():
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name][ids if name == "embedding" else ...] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("vectorized", [False, True])
def test_scaled_exp2_is_finite_and_proportional_to_exp2(vectorized, monkeypatch):
    monkeypatch.setattr(exponentials, "EXP2_IS_VECTORIZED", vectorized)
    exponents = np.append(np.linspace(-45, 45, 200_001), [-np.inf, np.inf]).astype(
        np.float32
    )
    factors = scaled_exp2_inplace(exponents.copy()) / np.exp2(
        exponents.clip(-40, 40), dtype=float
    )
    assert factors.max() / factors.min() == pytest.approx(1, abs=2e-4)


def test_float32_scores_and_gradients_match_float64(model):
    texts = [
        np.random.default_rng(size).integers(9, size=size) for size in (0, 7, 2_000)
    ]
    segments = model.stretches(texts).rows
    scores, (gradients, _) = model.log10_probabilities(texts), model.gradients(segments)
    model.weights = {
        name: value.astype(np.float32) for name, value in model.weights.items()
    }
    assert model.log10_probabilities(texts) == pytest.approx(scores, rel=1e-4)
    for name, gradient in model.gradients(segments)[0].items():
        assert gradient == pytest.approx(
            gradients[name], abs=1e-3 * float(abs(gradient).max())
        )


def test_trained_model_beats_frequency_baseline_on_held_out_texts(
    spark, sample_dir, monkeypatch
):
    encoder = SubwordEncoder(queries.resolve_tokenizer_path(queries.SUBWORD_FILE))
    docs_df = queries.read_corpus(spark, sample_dir).repartition(4)
    encoded_df = materialize(
        language_model.with_subword_ids(docs_df, encoder, keep=["doc_id"])
    )

    def train_and_compute_perplexity():
        trained_model = language_model.train_model(
            encoded_df.filter("doc_id % 5 != 0"), encoder
        )
        held_out_df = encoded_df.filter("doc_id % 5 = 0")
        scored_df = language_model.with_log_probability(
            held_out_df, trained_model, encoder
        )
        return scored_df.selectExpr("power(10, -sum(score) / sum(n_subwords))").first()[
            0
        ]

    trained_perplexity = train_and_compute_perplexity()
    monkeypatch.setattr(language_model, "PHASE_ENDS", ())
    assert trained_perplexity < 0.7 * train_and_compute_perplexity()


def test_query_scores_edge_cases_and_excludes_held_out_fold_from_training(
    spark, tmp_path
):
    texts = [*corpus.EDGE_CASE_TEXTS, *map(corpus.prose, range(40))]
    held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in range(len(texts))]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    corpus_dir = corpus.write_corpus(tmp_path, texts)
    rows = sorted(queries.language_model_scores(spark, corpus_dir).collect())
    assert [row.held_out for row in rows] == held_out
    expected = list(reference_unigram_scores(train_texts, texts))
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == expected
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(-math.inf < row.score < 0 for row in rows)
    null_score, _, blank_score, lowercase_score, uppercase_score, *_ = (
        row.score for row in rows
    )
    assert (null_score, lowercase_score) == pytest.approx(
        (blank_score, uppercase_score)
    )


def test_unigram_scores_are_exact_for_rare_and_frequent_words(spark):
    texts = [*map(corpus.prose, range(30)), None]
    rows = [*enumerate(texts), (0, texts[0]), (None, "ta unseen")]
    docs_df = corpus.with_clashing_columns(
        create_df(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    unigram_model = UnigramModel(docs_df.filter("doc_id < 20"), max_frequent_words=10)
    expected = reference_unigram_scores([texts[0], *texts[:20]], ["ta unseen", *texts])
    assert [
        row[1:]
        for row in collect_sorted_tuples(unigram_model.scores(docs_df, ["doc_id"]))
    ] == list(expected)
