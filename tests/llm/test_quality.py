"""Test that the byte-level quality classifier learns from raw text and scores full documents."""

import numpy as np
import pytest

from regionlens.llm import quality, queries
from regionlens.llm.convolution import PAD, WIDTH, ByteNetwork, split_into_chunks
from tests.llm import corpus
from tests.support.tables import create_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def network(spark):
    texts = [
        corpus.make_low_quality_text(seed) if seed % 2 else corpus.prose(seed)
        for seed in range(200)
    ]
    edge_case_labels = [(None, 1), (0, 0), (2, None), (4, 7)]
    labels = [(seed, 1 - seed % 2) for seed in range(200)] * 2 + edge_case_labels
    labels = create_df(spark, labels, "doc_id long, quality int")
    docs = corpus.documents(spark, texts)
    return quality.train_classifier(docs, labels, max_examples=150, steps=200)


def test_per_class_recall_is_high_on_held_out_documents(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas()
    assert len(scores) == queries.read_corpus(spark, sample_dir).count()
    assert (
        scores["score"].between(0, 1).all() and 0.25 < scores["held_out"].mean() < 0.4
    )
    labels = queries.read_corpus(spark, sample_dir, "labels").toPandas()
    held_out = scores[scores["held_out"]].merge(labels)
    recall_by_class = (
        (held_out["predicted"] == held_out["quality"])
        .groupby(held_out["quality"])
        .mean()
    )
    assert recall_by_class[0] >= 0.85 and recall_by_class[1] >= 0.97


def test_score_uses_full_text_not_just_prefix(network):
    good_prefix_text = corpus.prose(300, 400) + corpus.make_low_quality_text(
        300, 40_000
    )
    bad_prefix_text = corpus.make_low_quality_text(300, 400) + corpus.prose(300, 40_000)
    low_score, high_score = network.probabilities(
        [good_prefix_text.encode(), bad_prefix_text.encode()]
    )
    assert low_score < 0.1 and high_score > 0.9


def test_batch_scores_match_individual_scores(network):
    texts = [(text or "").encode() for text in corpus.EDGE_CASE_TEXTS]
    individual_scores = [network.probabilities([text])[0] for text in texts]
    np.testing.assert_allclose(
        network.probabilities(texts), individual_scores, atol=1e-5
    )


def test_filter_keeps_high_quality_rows_unchanged(spark, network):
    good_text = corpus.prose(500)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        *((2, corpus.make_low_quality_text(seed)) for seed in range(500, 506)),
    ]
    docs = corpus.with_clashing_columns(create_df(spark, rows, corpus.DOCUMENT_SCHEMA))
    filtered_df = quality.filter_by_quality(docs, network)
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
        (None, good_text),
        (1, good_text),
        (1, good_text),
    ]
    corpus.assert_clashing_columns_survive(filtered_df, docs)


def test_chunks_cover_every_convolution_window():
    text = bytes(np.random.default_rng(0).integers(PAD, size=1_000, dtype=np.uint8))
    chunks = [row.tobytes() for row in split_into_chunks([text]).rows]
    assert all(
        any(text[i : i + WIDTH] in chunk for chunk in chunks) for i in range(len(text))
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork()
    rng = np.random.default_rng(0)
    assert network.probabilities([b"", b"text"]).tolist() == [0.5, 0.5]
    network.weights = {
        name: rng.normal(0, 0.2, w.shape) for name, w in network.weights.items()
    }
    texts = [corpus.prose(1).encode(), corpus.make_low_quality_text(1).encode()]
    labels = np.array([1, 0])

    def compute_loss():
        return -np.log(abs(1 - labels - network.probabilities(texts))).mean()

    for name, gradient in network.gradients(split_into_chunks(texts), labels).items():
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
