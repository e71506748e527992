"""Tests for exact deduplication against a dictionary-based reference."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regionlens.llm.exact_dedup import ExactDuplicates
from regionlens.llm.patricia import NODE_BYTES, Entry, PatriciaTrie
from tests.llm import corpus
from tests.support.tables import create_df, collect_sorted_tuples

STRINGS = st.lists(st.sampled_from([b"a", b"b", b"\0", b"c" * 700]), max_size=5).map(
    b"".join
)


@given(st.lists(STRINGS, max_size=40), st.integers(0, 30 * NODE_BYTES))
def test_trie_retains_or_spills_all_copies_of_each_string(strings, max_bytes):
    trie, spilled = PatriciaTrie(), []
    for entry in (Entry(content, -index, 1) for index, content in enumerate(strings)):
        spilled += trie.spill(max_bytes) if trie.insert(entry) else [entry]
    retained = list(trie.entries())
    canonical_ids = {content: -index for index, content in enumerate(strings)}
    assert all(
        entry[1:] == (canonical_ids[entry.content], strings.count(entry.content))
        for entry in retained
    )
    assert Counter(
        e.content for e in retained + spilled for _ in range(e.copies)
    ) == Counter(strings)
    assert bool(retained) == bool(strings) and (
        trie.held_bytes <= max_bytes or len(retained) == 1
    )


def test_spilling_does_not_change_results(spark, monkeypatch):
    texts = [
        corpus.prose(seed % 60).replace(" ", " " * (seed % 7)) for seed in range(200)
    ]
    docs_df = corpus.documents(spark, [*texts, *corpus.EDGE_CASE_TEXTS]).repartition(3)
    expected = collect_sorted_tuples(ExactDuplicates(docs_df).verdicts())
    monkeypatch.setattr("regionlens.llm.exact_dedup.TRIE_FILL", 100)
    assert (
        collect_sorted_tuples(ExactDuplicates(docs_df, trie_bytes=4_000).verdicts())
        == expected
    )


def test_keeps_one_row_per_group_with_ties_and_duplicate_rows(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (3, "ab "),
        (1, "ab"),
        (None, "c"),
        (9, "c"),
        (None, "d"),
    ]
    rows += [(None, "d"), (4, None), (5, "\n"), (4, "e")]
    docs_df = corpus.with_clashing_columns(
        create_df(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    dedup = ExactDuplicates(docs_df)
    decisions_df = dedup.verdicts()
    expected = [(None, None, 2), (3, 3, 4), (4, 4, 1), (5, 5, 2), (9, 9, 2)]
    assert decisions_df.count() == len(rows)
    assert (
        collect_sorted_tuples(
            decisions_df.filter("kept"), "doc_id", "keep_id", "group_size"
        )
        == expected
    )
    assert collect_sorted_tuples(dedup.documents(), "doc_id") == [
        row[:1] for row in expected
    ]
    corpus.assert_clashing_columns_survive(dedup.documents(), docs_df)


def test_byte_exact_matching_with_equal_priority_keeps_smallest_id(spark):
    docs_df = corpus.documents(spark, ["a b", "ab", "a b", "A b"])
    decisions_df = ExactDuplicates(docs_df, ignore=b"", priority=F.lit(0)).verdicts()
    assert collect_sorted_tuples(decisions_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
    ]
