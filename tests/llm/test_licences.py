"""Tests that verbatim and reworded licence notices match only if their key phrases are present."""

import pytest

from regionlens.llm import queries
from regionlens.llm.licence_templates import NOTICES, TEMPLATES, Template
from regionlens.llm.licences import scan_licences
from tests.llm import corpus
from tests.support.tables import create_df, collect_sorted_tuples

MIT = NOTICES[0].text


def test_detects_every_template_at_end_of_long_text(spark):
    docs_df = corpus.documents(
        spark, [f"{corpus.prose(0, 9_000)} {template.text}" for template in TEMPLATES]
    )
    for row in scan_licences(docs_df, keep=["doc_id"]).collect():
        assert (row.doc_id, TEMPLATES[row.doc_id].label, 9_000, 1.0) in map(
            tuple, row.matches
        )


def test_rewording_lowers_score_and_missing_key_phrase_prevents_match(spark, tmp_path):
    texts = [
        MIT.replace("any person", "any natural or legal person").replace(
            "hereby", "now"
        ),
        MIT.replace("free of charge", "for a fee"),
        " ".join(reversed(MIT.split())),
        f"Released under the MIT License. {corpus.prose(1)} All rights reserved.",
        "mit der license under the",
        *corpus.EDGE_CASE_TEXTS,
    ]
    result_df = queries.licence_labels(spark, corpus.write_corpus(tmp_path, texts))
    rows = collect_sorted_tuples(result_df, "doc_id", "base_labels", "labels", "score")
    reworded, *others = [row[1:] for row in rows]
    assert reworded[:2] == ("", "mit") and 0.9 < reworded[2] < 1
    assert others.pop(2) == ("mit", "all-rights-reserved,mit", 1.0)
    assert set(others) == {("", "", 0.0)}


def test_finds_overlapping_matches_and_preserves_duplicate_rows_and_other_columns(
    spark,
):
    rows = [(None, "Ha ha ha, mine")] * 2
    docs_df = corpus.with_clashing_columns(
        create_df(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    scanned_df = scan_licences(
        docs_df, [Template("joke", "ha ha"), Template("own", "mine")]
    )
    assert (
        collect_sorted_tuples(scanned_df, "n_words", "matches.start")
        == [(4, [0, 1, 3])] * 2
    )
    corpus.assert_clashing_columns_survive(
        scanned_df.drop("n_words", "matches"), docs_df
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="word"):
        scan_licences(corpus.documents(spark, []), [Template("none", "...")])
