"""Test that each corpus pipeline stage transforms the previous stage's output."""

import pytest

import corpus_pipeline
from regionlens.llm import queries
from regionlens.runtime.scratch import materialize
from tests.llm import corpus
from tests.support.tables import collect_sorted_tuples


def test_stages_filter_deduplicate_mix_and_encode_documents(spark, tmp_path):
    clean = [corpus.prose(seed, 150) for seed in range(80)]
    low_quality = [corpus.make_low_quality_text(seed) for seed in range(100, 220)]
    exact_duplicates = [text.replace(" ", "\n", 1) for text in clean[:5]]
    near_duplicates = [corpus.apply_random_edits(text, 0, 1) for text in clean[5:10]]
    labels = [True] * len(clean) + [False] * len(low_quality)
    corpus_dir = corpus.write_corpus(
        tmp_path, clean + low_quality + exact_duplicates + near_duplicates, labels
    )
    docs = queries.read_corpus(spark, corpus_dir)
    input_df = docs = corpus.with_clashing_columns(
        docs.union(docs.filter("doc_id = 20"))
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = ids_by_stage
    assert filtered_ids == sorted([*range(80), 20, *range(200, 210)])
    assert exact_dedup_ids == [*range(80), *range(205, 210)]
    assert near_dedup_ids == list(range(80))
    assert set(mixed_ids) <= set(near_dedup_ids) and len(mixed_ids) == pytest.approx(
        120, abs=2
    )
    assert encoded_ids == mixed_ids
    assert docs.filter("n_tokens < 150 OR length(ids) != 4 * n_tokens").isEmpty()


@pytest.mark.parametrize(
    "texts", [[], corpus.EDGE_CASE_TEXTS * 2], ids=["empty", "odd"]
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, texts):
    result = corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, texts))
    assert result.columns == ["doc_id", "source", "n_tokens", "ids"]
    assert result.isEmpty() == (not texts)
    assert result.filter("doc_id IN (0, 1, 4) OR doc_id >= 10").isEmpty()
