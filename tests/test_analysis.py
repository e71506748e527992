"""Test sketches, samples and indices against exact reference calculations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regionlens.analysis import sketches
from regionlens.analysis.peers import find_nearest_peers
from regionlens.model.facts import with_per_capita
from regionlens.model.views import get_facts_with_known_location
from regionlens.queries import analysis, charts, common_sql
from regionlens.reports.scatter import stratified_sample
from regionlens.schemas import VINTAGE_COLUMNS
from regionlens.sources.tables import read_stored_tables
from tests.support.kmeans import squared_distances, z_scores
from tests.support.tables import run_sql, collect_sorted_tuples

REGION_GROUP_KEY = [*VINTAGE_COLUMNS, "id_regiao"]
FEATURE_COLUMNS = ["populacao", "pib_mil_reais"]


def read_facts_with_region(data_dir):
    facts = run_sql(
        data_dir, f"FROM {common_sql.FACTS_WITH_KNOWN_LOCATION}"
    ).to_pandas()
    return facts.astype({"pib_mil_reais": float})


def test_gini_index_matches_pairwise_definition(spark, odd_dir):
    positive_by_vintage = (
        read_facts_with_region(odd_dir)
        .query("populacao > 0 and pib_mil_reais > 0")
        .groupby(VINTAGE_COLUMNS)
    )
    for row in analysis.regional_inequality(spark, odd_dir).collect():
        facts = positive_by_vintage.get_group((row.ano_populacao, row.ano_pib))
        products = np.outer(
            *(facts[column] / facts[column].sum() for column in FEATURE_COLUMNS)
        )
        assert row.gini == pytest.approx(
            np.abs(products - products.T).sum() / 2, abs=1e-12
        )


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, data_dir):
    result = analysis.approx_per_capita_quantiles(spark, data_dir).collect()
    groups = (
        read_facts_with_region(data_dir)
        .dropna(subset="pib_per_capita")
        .groupby(REGION_GROUP_KEY)["pib_per_capita"]
    )
    assert len(result) == 5 * groups.ngroups
    for row in result:
        ratios = groups.get_group(row[:3]).to_numpy()
        min_rank = (ratios < row.pib_per_capita).sum() + 1
        max_rank = (ratios <= row.pib_per_capita).sum()
        target_rank = len(ratios) * row.pct / 100
        tolerance = 0.001 * len(ratios) + 1
        assert row.n_facts == len(ratios)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def assert_percentiles(result):
    facts = result.toArrow().to_pandas().sort_values("pib_per_capita")
    exact_percentiles = 100 * facts.groupby(VINTAGE_COLUMNS)["pib_per_capita"].rank(
        "max", pct=True
    )
    np.testing.assert_allclose(facts["percentile"], exact_percentiles, atol=0.5)
    ranked_facts = facts.dropna(subset="percentile")
    is_monotonic = ranked_facts.groupby(VINTAGE_COLUMNS)[
        "percentile"
    ].is_monotonic_increasing
    assert is_monotonic.all()


def test_approx_percentiles_are_accurate_even_for_small_vintages(spark, data_dir):
    assert_percentiles(analysis.approx_percentile_ranking(spark, data_dir))


def test_approx_percentiles_are_accurate_after_sketch_compression_and_merge(spark):
    facts = spark.range(300_000, numPartitions=12).selectExpr(
        "2024 AS ano_populacao",
        "int(id % 2) AS ano_pib",
        "7 AS populacao",
        "if(id % 3 = 0, 5, id * id) AS pib_mil_reais",
    )
    assert_percentiles(sketches.with_percentile(facts))


def test_approx_distinct_state_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = f"""
        SELECT dataset, ano, coalesce(month, 'all') AS fetch_month, count(*) AS n_rows,
               count(DISTINCT codigo_estado) AS exact
        FROM (SELECT *, strftime(fetched_at, '%Y-%m') AS month FROM {common_sql.OBSERVATIONS})
        GROUP BY dataset, ano, ROLLUP (month)
    """
    result = analysis.approx_states_covered(spark, data_dir).toPandas()
    joined = pd.merge(
        result, run_sql(data_dir, exact_counts_sql).to_pandas(), how="outer"
    )
    assert (
        abs(joined["n_states"] - joined["exact"])
        <= np.maximum(0.05 * joined["exact"], 2)
    ).all()


def test_sample_has_expected_size_and_distribution_per_region(spark, data_dir):
    sample_by_region = (
        charts.sample_scatter_points(spark, data_dir).toPandas().groupby("id_regiao")
    )
    facts_by_region = (
        read_facts_with_region(data_dir)
        .dropna(subset=FEATURE_COLUMNS)
        .groupby("id_regiao")
    )
    assert sample_by_region.ngroups == facts_by_region.ngroups
    for region, facts in facts_by_region:
        sampled = facts.merge(
            sample_by_region.get_group(region)[["id_fato", "weight"]], validate="1:1"
        )
        assert (
            len(sampled)
            == len(sample_by_region.get_group(region))
            == min(200, len(facts))
        )
        assert sampled["weight"].sum() == pytest.approx(len(facts))
        for column in FEATURE_COLUMNS:
            empirical_cdfs = [
                np.searchsorted(np.sort(df[column]), facts[column], "right") / len(df)
                for df in (sampled, facts)
            ]
            np.testing.assert_allclose(*empirical_cdfs, atol=0.2)


def test_sample_depends_on_seed_not_row_order(spark, sample_dir):
    facts = get_facts_with_known_location(read_stored_tables(spark, sample_dir))
    baseline = collect_sorted_tuples(stratified_sample(facts))
    assert (
        collect_sorted_tuples(
            stratified_sample(facts.repartition(5, F.hash("populacao")))
        )
        == baseline
    )
    assert collect_sorted_tuples(stratified_sample(facts, seed=1)) != baseline


def assert_nearest_peers(result, facts):
    result = result.toArrow().to_pandas().sort_values(["id_fato", "place"])
    expected_count = 0
    assert not result.duplicated(["id_fato", "peer_id_fato"]).any()
    for _, vintage in facts.sort_values("id_fato").groupby(VINTAGE_COLUMNS):
        points, ids, num_peers = (
            z_scores(vintage),
            vintage["id_fato"],
            min(5, len(vintage) - 1),
        )
        distances = np.sqrt(squared_distances(points, points)) + np.diag(
            [np.inf] * len(ids)
        )
        matches = result[result["id_fato"].isin(ids)]
        fact_idx, peer_idx = (
            np.searchsorted(ids, matches[name]) for name in ("id_fato", "peer_id_fato")
        )
        assert matches["place"].tolist() == list(range(1, num_peers + 1)) * len(ids)
        for expected in (
            distances[fact_idx, peer_idx],
            np.sort(distances)[:, :num_peers].ravel(),
        ):
            np.testing.assert_allclose(
                matches["distance"], expected, rtol=1e-9, atol=1e-15
            )
        expected_count += num_peers * len(ids)
    assert len(result) == expected_count


def test_nearest_peers_match_brute_force(spark, data_dir):
    facts = run_sql(data_dir, f"FROM {common_sql.COMPLETE_FACTS}").to_pandas()
    assert_nearest_peers(analysis.similar_states(spark, data_dir), facts)


def test_nearest_peers_with_many_duplicates_and_extreme_outlier(spark):
    facts = spark.range(3_600).selectExpr(
        "id AS id_fato",
        "id AS id_estado",
        "2024 AS ano_populacao",
        "int(id = 2) AS ano_pib",
        "if(id % 3 = 0, 500, pmod(hash(id), 1000) + 1) AS populacao",
        "if(id = 1, 1e12, if(id % 3 = 0, 500, pmod(hash(-id), 1000))) AS pib_mil_reais",
    )
    facts = with_per_capita(facts)
    assert_nearest_peers(find_nearest_peers(facts), facts.toPandas())
