"""Tests for source mixing against single-machine budget allocation and sampling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regionlens.llm import queries
from regionlens.llm.mixing import Mix, Recipe
from tests.llm import corpus
from tests.support.tables import create_df, collect_sorted_tuples


def reference_targets(sizes, weights, budget_ratio, max_epochs):
    targets = {}
    budget = budget_ratio * sum(sizes.values())
    while remaining := sizes.keys() - targets.keys():
        scale = (budget - sum(targets.values())) / sum(
            weights[name] for name in remaining
        )
        capped = [
            name
            for name in remaining
            if scale * weights[name] > max_epochs * sizes[name]
        ]
        if not capped:
            return targets | {name: scale * weights[name] for name in remaining}
        targets |= {name: max_epochs * sizes[name] for name in capped}
    return targets


def assert_plan_matches_recipe(plan_df):
    plan_df = plan_df.toPandas().fillna({"source": "\U0010ffff"})
    sizes = plan_df.groupby("source")["size"].sum().to_dict()
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5, 2)
    for name, group in plan_df.groupby("source"):
        assert set(group["source_size"]) == {sizes[name]}
        assert group["target"].tolist() == pytest.approx([targets[name]] * len(group))
        assert (
            abs(group["taken"].sum() - targets[name]) <= group["size"].max() / 2 + 1e-6
        )
        assert group["copies"].max() <= min(2, group["copies"].min() + 1)


def test_sources_reach_targets_without_python_udfs(spark, sample_dir, capsys):
    plan_df = queries.mix_sources(spark, sample_dir)
    assert_plan_matches_recipe(plan_df)
    plan_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_edge_case_texts_and_sources(spark):
    sources = [None, "", "B", "a", "é", "\U0001f600", "￿"]
    texts = [*corpus.EDGE_CASE_TEXTS, *(corpus.prose(seed, seed) for seed in range(60))]
    rows = [(n, text, sources[n % len(sources)]) for n, text in enumerate(texts)]
    docs_df = create_df(spark, [*rows, (99, None, "nothing")], corpus.DOCUMENT_SCHEMA)
    plan_df = Mix(docs_df, queries.RECIPE).plan()
    assert_plan_matches_recipe(plan_df)
    assert collect_sorted_tuples(plan_df, "doc_id", "size")[:-1] == [
        (n, len(corpus.tokenize_words(t))) for n, t, _ in rows
    ]


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(id < 9) source"
    )
    recipe = Recipe({"false": 1}, share=0.1)
    quality = F.expr("array(1D, 4D, 0D, NULL, double('nan'))[doc_id % 5]")
    sample, repartitioned_sample = (
        collect_sorted_tuples(Mix(df, recipe, quality=quality).documents(), "doc_id")
        for df in (docs_df, docs_df.repartition(3))
    )
    tier_counts = Counter(doc_id % 5 for (doc_id,) in sample)
    assert sample == repartitioned_sample and len(sample) == 3_000 and sample[0] >= (9,)
    assert set(tier_counts) == {0, 1} and 3 < tier_counts[1] / tier_counts[0] < 4


def test_replicates_documents_as_planned_and_preserves_columns(spark):
    rows = [(n % 20 or None, corpus.prose(n % 20), "ab"[n % 2]) for n in range(30)]
    docs_df = corpus.with_clashing_columns(
        create_df(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    mix = Mix(docs_df, Recipe({"a": 3, "b": 1}, share=1.7, max_epochs=2.5))
    expected_df = mix.plan().groupBy("doc_id").sum("copies").where("`sum(copies)` > 0")
    assert collect_sorted_tuples(
        mix.documents().groupBy("doc_id").count()
    ) == collect_sorted_tuples(expected_df)
    corpus.assert_clashing_columns_survive(mix.documents(), docs_df)


@pytest.mark.parametrize(
    "settings", [([],), ([-1],), ([1], float("nan")), ({"a": float("inf")},)]
)
def test_rejects_invalid_recipe(settings):
    with pytest.raises(ValueError):
        Recipe(*settings)
