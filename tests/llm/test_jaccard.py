"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionlens.llm import signature_tree
from regionlens.llm.components import connected_components
from regionlens.llm.jaccard import NearDuplicates
from regionlens.llm.shingle_sets import Similarity
from regionlens.llm.signature_tree import find_spanning_links
from regionlens.llm.words import hash_shingles
from tests.llm import corpus
from tests.support.tables import create_df, collect_sorted_tuples

SETS = st.frozensets(st.integers(0, 11), min_size=1)
THRESHOLDS = st.sampled_from(
    [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)


def shingles(text, width):
    words = corpus.tokenize_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def similar_pairs(sets, threshold):
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def make_overlapping_texts():
    """Generate edit chains, a large near-threshold cluster, nested texts and a shared passage."""
    base = corpus.prose(1, 150)
    passage = corpus.prose(2, 120)
    texts = [*corpus.EDGE_CASE_TEXTS * 2, corpus.prose(3, 150)]
    for seed in range(12):
        texts.append(corpus.apply_random_edits(texts[-1], seed, 2))
    texts += [corpus.apply_random_edits(base, seed, seed % 6) for seed in range(90)]
    texts += [
        " ".join(corpus.prose(4, 300).split()[:length])
        for length in (103, 120, 140, 163, 300)
    ]
    texts += [f"{passage} {corpus.prose(seed, seed)}" for seed in range(5, 45)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "piece_tokens"),
    [(4, 0.85, 2**20), (5, 0.8, 15_000), (1, 0.5, 40_000)],
)
def test_components_match_brute_force(spark, width, threshold, piece_tokens):
    texts = make_overlapping_texts()
    sets = [shingles(text, width) for text in texts]
    expected_labels = reference_connected_components(
        len(sets), similar_pairs(sets, Fraction(str(threshold)))
    )
    docs_df = corpus.documents(spark, texts).repartition(3)
    result_df = NearDuplicates(
        docs_df, width, threshold, piece_tokens=piece_tokens
    ).components()
    assert collect_sorted_tuples(result_df) == list(
        zip(itertools.count(), map(len, sets), expected_labels)
    )


def test_keeps_one_row_per_component_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr("regionlens.operators.joins.MAX_BROADCAST_BYTES", 0)
    first, second, third = (corpus.prose(seed, 200) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (6, f"{first} x"),
        (None, f"{first} y"),
        (6, second),
    ]
    rows += [(None, third), (7, None), (8, " ")]
    docs_df = corpus.with_clashing_columns(
        create_df(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    deduplicated_df = NearDuplicates(docs_df).documents()
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, third),
        (5, first),
        (6, second),
        *rows[-2:],
    ]
    corpus.assert_clashing_columns_survive(deduplicated_df, docs_df)


@given(st.lists(st.tuples(SETS, st.booleans()), min_size=1, max_size=14), THRESHOLDS)
def test_traversal_connectivity_matches_brute_force(rows, threshold):
    sets, sides = zip(*rows)
    pairs = similar_pairs(sets, threshold)
    pairs = [(i, j) for i, j in pairs if sides[i] != sides[j] or len(set(sides)) == 1]
    arrays = [np.array(list(tokens)) for tokens in sets]
    edges = find_spanning_links(arrays, range(len(sets)), sides, threshold)
    assert reference_connected_components(
        len(sets), edges
    ) == reference_connected_components(len(sets), pairs)


@pytest.mark.parametrize("families", [1, 1_000])
def test_traversal_prunes_most_node_pairs(monkeypatch, families):
    visits = itertools.count()
    original_between = signature_tree._Traversal.between
    monkeypatch.setattr(
        signature_tree._Traversal,
        "between",
        lambda *nodes: (next(visits), original_between(*nodes)),
    )
    sets = [
        np.append(np.arange(20) + 20 * (n % families), -1 - n) for n in range(2_000)
    ]
    edges = find_spanning_links(sets, range(2_000), [False] * 2_000, Fraction(4, 5))
    assert len(edges) == 2_000 - families and next(visits) < 20_000


@settings(max_examples=400)
@given(st.integers(1, 300), st.integers(0, 2**32), THRESHOLDS)
def test_sets_at_threshold_pass_prefix_filter_and_share_join_key(
    union_size, seed, threshold
):
    rng = random.Random(seed)
    similarity = Similarity(1, threshold)
    tokens = sorted(rng.sample(range(2**59), union_size))
    diff_size = union_size - similarity.least_overlap(union_size)
    split_index = rng.choice([0, rng.randint(0, diff_size)])
    pair = a, b = tokens[:split_index] + tokens[diff_size:], tokens[split_index:]
    prefixes = [
        set(side[: similarity.prefix(len(side), similarity.witnesses(len(side)))])
        for side in pair
    ]
    min_prefix_overlap = similarity.witnesses(
        similarity.least_overlap(max(len(a), len(b)))
    )
    assert len(set.intersection(*prefixes)) >= min_prefix_overlap
    assert np.intersect1d(
        *(similarity.meeting_keys(np.array(side)) for side in pair)
    ).size


@given(
    st.lists(st.text("aAé\0 \n", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hash_sets = [
        set(hashes)
        for hashes in hash_shingles([text.encode() for text in texts], width)
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    for i, j in itertools.combinations_with_replacement(range(len(texts)), 2):
        assert len(hash_sets[i] & hash_sets[j]) == len(
            shingle_sets[i] & shingle_sets[j]
        )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((90, leaf) for leaf in range(50, 100)),
        (45, 45),
    ]
    expected = [
        pair
        for pair in enumerate(reference_connected_components(100, edges))
        if pair[0] != pair[1]
    ]
    assert (
        collect_sorted_tuples(
            connected_components(create_df(spark, edges, "a long, b long"))
        )
        == expected
    )
