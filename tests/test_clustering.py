"""Test clustering against a single-node reference k-means implementation."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regionlens.clustering.features import FEATURES
from regionlens.clustering.fixed_start import cluster_from_quantiles
from regionlens.clustering.kmeans import KMeans
from regionlens.clustering.profiles import ProfileModel, rank_and_cluster
from regionlens.clustering.stability import compute_profile_agreement
from regionlens.model.facts import with_per_capita
from regionlens.queries import clustering, common_sql, warehouse
from regionlens.runtime.session import session_settings
from regionlens.schemas import FACT_KEY, VINTAGE_COLUMNS
from regionlens.sources.tables import read_table
from tests.support import kmeans as plain
from tests.support.tables import create_df, run_sql, collect_sorted_tuples, write_tables

MEASURES_SCHEMA = (
    "id_fato long, g int, populacao double, pib_mil_reais double, pib_per_capita double"
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_reference_facts(data_dir):
    """Read the stored facts with GDP per capita, rank and region using DuckDB."""
    return run_sql(data_dir, f"FROM {common_sql.ANALYSIS_VIEW}").to_pandas()


def read_complete_facts(data_dir):
    return read_reference_facts(data_dir).dropna(subset="pib_per_capita")


def read_stored_facts(spark, data_dir):
    return with_per_capita(read_table(spark, data_dir, "stored_facts"))


def collect_profiles(spark, *measures, **options):
    facts = create_df(
        spark,
        [(fact_id, 0, *row) for fact_id, row in enumerate(measures)],
        MEASURES_SCHEMA,
    )
    result = rank_and_cluster(facts, ["g"], **options).orderBy("id_fato")
    return [row[-3:] for row in result.collect()]


def test_ranks_match_sql_and_profiles_are_valid(spark, data_dir):
    result = clustering.rank_and_cluster(spark, data_dir).toArrow().to_pandas()
    ranks = [
        facts.set_index("id_fato")["ranking_pib_per_capita"].sort_index()
        for facts in (result, read_reference_facts(data_dir))
    ]
    pd.testing.assert_series_equal(*ranks)
    plain.assert_valid_profiles(result, VINTAGE_COLUMNS)


def test_clusters_vintages_spanning_multiple_partitions(spark, sample_dir):
    with session_settings(spark, NO_COALESCE_CONF):
        result = rank_and_cluster(read_stored_facts(spark, sample_dir))
    plain.assert_valid_profiles(result.toArrow().to_pandas(), VINTAGE_COLUMNS)


def test_load_facts_handles_small_variance_with_large_mean(spark, tmp_path):
    rng = np.random.default_rng(0)

    def make_raw_rows(year, amounts):
        return [
            (n, year, datetime(2025, 1, 1), str(n), "", str(v))
            for n, v in enumerate(amounts)
        ]

    input_dir = write_tables(
        tmp_path,
        raw_population=make_raw_rows(2024, 10**9 + rng.integers(4, size=400)),
        raw_gdp=make_raw_rows(2023, rng.integers(10**6, 10**9, size=400)),
        stored_states=[(n, str(n), "State", None) for n in range(400)],
    )
    facts = with_per_capita(warehouse.load_facts(spark, input_dir))
    plain.assert_valid_profiles(facts.toArrow().to_pandas(), VINTAGE_COLUMNS)


@pytest.mark.parametrize("group", [["g"], []], ids=str)
def test_extreme_outlier_does_not_collapse_other_clusters(spark, group):
    value_expr = "if(id = 0, 1e12, id % 3 * 100 + hash(id) % 1000 / 500)"
    measures = [f"{value_expr} AS {name}" for name in plain.MEASURES]
    facts = spark.range(6_000).selectExpr("id", "0 AS g", *measures)
    # Spark optimizes a join on a constant into a filter and a cross join with the one matching row.
    with session_settings(spark, {"spark.sql.crossJoin.enabled": "true"}):
        result = rank_and_cluster(facts, group)
        assert result.where("cluster != if(id = 0, 3, id % 3)").isEmpty()


def test_profiles_are_independent_of_input_partitioning(spark, sample_dir):
    facts = read_stored_facts(spark, sample_dir)
    expected, actual = (
        rank_and_cluster(df) for df in (facts, facts.repartition(5, "populacao"))
    )
    assert collect_sorted_tuples(
        expected, "id_fato", "cluster"
    ) == collect_sorted_tuples(actual, "id_fato", "cluster")


@pytest.mark.parametrize(
    "kmeans", [KMeans(), KMeans().for_small_groups()], ids=["shared", "tasks"]
)
def test_group_profiles_are_independent_of_other_groups(spark, sample_dir, kmeans):
    facts = read_stored_facts(spark, sample_dir).withColumn(
        "g", F.expr("string(hash(id_estado) % 150)")
    )
    all_groups_df = rank_and_cluster(facts, ["g"], kmeans)
    expected = all_groups_df.where("g < '2'")
    actual = rank_and_cluster(facts.where("g < '2'"), ["g"], kmeans)
    assert collect_sorted_tuples(
        expected, "id_fato", "cluster"
    ) == collect_sorted_tuples(actual, "id_fato", "cluster")
    plain.assert_valid_profiles(all_groups_df.toArrow().to_pandas(), ["g"])


def test_profiles_are_unchanged_when_groups_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    expected = collect_sorted_tuples(
        rank_and_cluster(read_stored_facts(spark, odd_dir))
    )
    monkeypatch.setattr("regionlens.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("regionlens.clustering.kmeans.CENTRES_PER_BATCH", 160)
    assert (
        collect_sorted_tuples(rank_and_cluster(read_stored_facts(spark, odd_dir)))
        == expected
    )


def test_weights_are_equivalent_to_repeated_rows(spark, sample_dir):
    weight = F.when(F.col("id_fato") % 500 == 0, 300).otherwise(
        F.col("id_fato") % 2 + 1
    )
    facts = (
        read_stored_facts(spark, sample_dir)
        .where("ano_pib = 2023")
        .withColumn("copies", weight)
    )
    result = rank_and_cluster(facts, weight="copies").toArrow().to_pandas()
    repeated = result.loc[result.index.repeat(result["copies"])].reset_index()
    plain.assert_valid_profiles(repeated, VINTAGE_COLUMNS)


def test_group_with_fewer_than_two_complete_facts_gets_single_profile(spark):
    assert collect_profiles(spark, (1, 1, 5), (None, 1, 9), (0, 1, None)) == [
        (2, 0, "perfil_unico"),
        (1, 0, "perfil_unico"),
        (None, 0, "perfil_unico"),
    ]


def test_identical_facts_share_cluster_and_incomplete_facts_are_unassigned(spark):
    nan = float("nan")
    assert collect_profiles(
        spark, (1, 7, 9), (1, 7, 9), (1, 2, 3), (None, 1, 5), (1, 1, nan)
    ) == [
        (1, 1, "perfil_2_por_pib_per_capita"),
        (1, 1, "perfil_2_por_pib_per_capita"),
        (3, 0, "perfil_1_por_pib_per_capita"),
        (2, -1, "sem_cluster"),
        (None, -1, "sem_cluster"),
    ]


def test_empty_input_returns_empty_result_and_missing_measure_raises(spark):
    facts = create_df(spark, [], MEASURES_SCHEMA)
    result = rank_and_cluster(facts, ["g"])
    assert result.isEmpty()
    assert result.columns[-3:] == [
        "ranking_pib_per_capita",
        "cluster",
        "perfil_cluster",
    ]
    with pytest.raises(ValueError, match="pib_mil_reais"):
        rank_and_cluster(facts.drop("pib_mil_reais"), ["g"])


def assert_fixed_init_matches_reference(result, data_dir, iterations=300):
    expected = []
    sorted_facts = read_complete_facts(data_dir).sort_values(
        ["pib_per_capita", "id_estado"]
    )
    for _, facts in sorted_facts.groupby(VINTAGE_COLUMNS):
        if len(facts) >= 4:
            points = plain.z_scores(facts)
            initial_centroids = points[
                [len(facts) * (2 * j + 1) // 8 for j in range(4)]
            ]
            labels = plain.run_lloyd(points, initial_centroids, iterations)
            means = facts.groupby(labels)["pib_per_capita"].transform("mean")
            expected += zip(facts["id_fato"], labels, means)
    actual = collect_sorted_tuples(result, "id_fato", "cluster", "centre_per_capita")
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-12, atol=1e-9)


def test_fixed_init_matches_reference(spark, data_dir):
    assert_fixed_init_matches_reference(
        clustering.kmeans_fixed_start(spark, data_dir), data_dir
    )


@pytest.mark.parametrize("iterations", [3, 300])
def test_distributed_passes_match_reference(spark, sample_dir, iterations):
    kmeans = KMeans(max_iterations=iterations)
    with session_settings(spark, NO_COALESCE_CONF):
        result = cluster_from_quantiles(
            read_stored_facts(spark, sample_dir), kmeans=kmeans
        )
    assert_fixed_init_matches_reference(result, sample_dir, iterations)


def test_regions_are_ranked_and_clustered_independently(spark, data_dir):
    result = clustering.cluster_within_regions(spark, data_dir).toArrow().to_pandas()
    regional_facts = read_complete_facts(data_dir).dropna(subset="nome_regiao")
    group_cols = [*VINTAGE_COLUMNS, "id_regiao"]
    facts = result.merge(
        regional_facts[[*FACT_KEY, "populacao", "pib_mil_reais"]], validate="1:1"
    )
    assert len(facts) == len(result) == len(regional_facts)
    ranks = facts.groupby(group_cols)["pib_per_capita"].rank("dense", ascending=False)
    assert (facts["region_rank"] == ranks).all()
    plain.assert_valid_profiles(facts, group_cols)


def test_centroid_counts_and_costs_include_every_fact(spark, data_dir):
    result = (
        clustering.profile_centres(spark, data_dir).toPandas().sort_values("cluster")
    )
    vintages = {
        key: facts
        for key, facts in read_complete_facts(data_dir).groupby(VINTAGE_COLUMNS)
        if len(facts) > 1
    }
    assert set(result.groupby(VINTAGE_COLUMNS).groups) == set(vintages)
    for key, centroids in result.groupby(VINTAGE_COLUMNS):
        values = vintages[key][plain.MEASURES].to_numpy(float)
        scale = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf)
        costs = plain.squared_distances(
            values / scale, centroids.filter(like="mean_").values / scale
        )
        assert (
            centroids["n_facts"].tolist() == np.bincount(costs.argmin(axis=1)).tolist()
        )
        assert centroids["cost"].sum() == pytest.approx(
            costs.min(axis=1).sum(), abs=1e-9
        )
    reference_cost = sum(
        plain.best_cost(plain.z_scores(facts), 4) for facts in vintages.values()
    )
    assert result["cost"].sum() <= 1.05 * reference_cost


def test_profile_mix_counts_facts_by_region_and_nearest_centroid(spark, data_dir):
    result = clustering.profile_mix_by_region(spark, data_dir).toPandas()
    for key, mix in result.sort_values(["id_regiao", "cluster"]).groupby(
        VINTAGE_COLUMNS
    ):
        facts = read_complete_facts(data_dir).groupby(VINTAGE_COLUMNS).get_group(key)
        centroids = mix.drop_duplicates("cluster")[FEATURES].to_numpy()
        labels = plain.squared_distances(plain.z_scores(facts), centroids).argmin(
            axis=1
        )
        regions = (
            facts.assign(cluster=labels)
            .dropna(subset="nome_regiao")
            .groupby("id_regiao")
        )
        counts = np.array(
            [np.bincount(r["cluster"], minlength=len(centroids)) for _, r in regions]
        )
        assert mix["n_facts"].tolist() == counts.ravel().tolist()
        np.testing.assert_allclose(
            mix["share"], (counts / counts.sum(axis=1)[:, None]).ravel()
        )


def test_transitions_compare_against_previous_year_vintage(spark, data_dir):
    result = clustering.profile_transitions(spark, data_dir)
    rows = result.collect()
    profiles = {
        (row.id_estado, row.ano_populacao, row.ano_pib): row.profile for row in rows
    }
    for row in rows:
        previous = profiles.get((row.id_estado, row.ano_populacao - 1, row.ano_pib - 1))
        movement = (
            "new"
            if previous is None
            else ["same", "up", "down"][np.sign(row.profile - previous)]
        )
        assert (row.previous_profile, row.movement) == (previous, movement)
    clusters = result.selectExpr(*FACT_KEY, "profile - 1 AS cluster").toPandas()
    assert len(clusters) == len(read_complete_facts(data_dir))
    plain.assert_valid_clusters(
        read_complete_facts(data_dir).merge(clusters), VINTAGE_COLUMNS
    )


def mean_silhouette(points, labels):
    sizes = np.bincount(labels)
    sq_norms = (points**2).sum(axis=1)
    scores = []
    membership = np.eye(len(sizes))[labels]
    for chunk in np.array_split(np.arange(len(points)), 20):
        sq_distances = sq_norms[chunk, None] + sq_norms - 2 * points[chunk] @ points.T
        distance_sums = sq_distances @ membership
        assigned_mask = membership[chunk] == 1
        peer_counts = sizes[labels[chunk]] - 1
        intra_dist = distance_sums[assigned_mask] / np.maximum(peer_counts, 1)
        inter_dist = np.where(assigned_mask, np.inf, distance_sums / sizes).min(axis=1)
        scores.extend(
            np.where(
                peer_counts > 0,
                (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
                0,
            )
        )
    return np.mean(scores)


def test_cluster_count_scores_match_pairwise_silhouette(spark, data_dir):
    result = (
        clustering.choose_cluster_count(spark, data_dir)
        .toPandas()
        .sort_values("cluster")
    )
    points = np.vstack(
        [
            plain.z_scores(facts)
            for _, facts in read_complete_facts(data_dir).groupby(VINTAGE_COLUMNS)
        ]
    )
    assert sorted(set(result["k"])) == list(range(2, 9))
    for k, fit in result.groupby("k"):
        costs = plain.squared_distances(points, fit[FEATURES].to_numpy())
        labels = costs.argmin(axis=1)
        assert len(fit) == k and fit["z_per_capita"].is_monotonic_increasing
        assert fit["n_facts"].tolist() == np.bincount(labels).tolist()
        np.testing.assert_allclose(fit["cost"], costs.min(axis=1).sum())
        np.testing.assert_allclose(fit["silhouette"], mean_silhouette(points, labels))
        assert fit["cost"].max() <= 1.05 * plain.best_cost(points, k)
    assert set(result[result["chosen"]]["k"]) == {
        result.loc[result["silhouette"].idxmax(), "k"]
    }


@pytest.mark.parametrize(
    ("distinct", "verdicts"), [(5, [(2, False), (3, False), (4, True)]), (2, [])]
)
def test_cluster_count_is_less_than_distinct_point_count(
    spark, tmp_path, distinct, verdicts
):
    measures = [(1000, 50), (2500, 700), (7000, 90), (12000, 4000), (30000, 650)][
        :distinct
    ] * 3
    facts = [(n, n, 2024, 2023, *pair, None) for n, pair in enumerate(measures)]
    result = clustering.choose_cluster_count(
        spark, write_tables(tmp_path, stored_facts=facts)
    )
    assert collect_sorted_tuples(result.select("k", "chosen").distinct()) == verdicts


def test_scoring_applies_training_scaling_to_all_vintages(spark, data_dir):
    scored = (
        clustering.score_vintages(spark, data_dir)
        .toPandas()
        .merge(read_reference_facts(data_dir))
    )
    complete = scored.dropna(subset="pib_per_capita")
    incomplete = scored[scored["pib_per_capita"].isna()]
    assert set(zip(incomplete["cluster"], incomplete["perfil_cluster"])) == {
        (-1, "sem_cluster")
    }
    assert incomplete["distance"].isna().all()

    training = complete.groupby(VINTAGE_COLUMNS).get_group((2024, 2023))
    plain.assert_valid_clusters(training, VINTAGE_COLUMNS)
    train_values, values = (
        pdf[plain.MEASURES].to_numpy(float) for pdf in (training, complete)
    )
    centroids = plain.compute_centroids(
        plain.z_scores(training), training["cluster"].to_numpy()
    )
    costs = plain.squared_distances(
        (values - train_values.mean(axis=0)) / train_values.std(axis=0), centroids
    )
    assert (complete["cluster"] == costs.argmin(axis=1)).all()
    np.testing.assert_allclose(
        complete["distance"], np.sqrt(costs.min(axis=1)), atol=1e-9
    )


def test_saves_and_loads_multi_group_and_empty_models(spark, odd_dir, tmp_path):
    facts = read_stored_facts(spark, odd_dir)
    model = ProfileModel.fit(facts)
    model.save(str(tmp_path / "several"))
    loaded = ProfileModel.load(spark, str(tmp_path / "several"), VINTAGE_COLUMNS)
    assert collect_sorted_tuples(loaded.score(facts)) == collect_sorted_tuples(
        model.score(facts)
    )
    with pytest.raises(ValueError, match="groups"):
        ProfileModel.load(spark, str(tmp_path / "several"))

    ProfileModel.fit(facts.where("ano_pib = 1999")).save(str(tmp_path / "none"))
    scored = ProfileModel.load(spark, str(tmp_path / "none")).score(facts)
    assert (
        collect_sorted_tuples(scored, "cluster", "distance")
        == [(-1, None)] * facts.count()
    )


def test_only_facts_on_cluster_boundary_are_unstable(spark):
    rng = np.random.default_rng(3)
    values = [*(mean + rng.normal() for mean in (0, 100, 300, 700) for _ in range(40))]
    values.append((np.mean(values[:40]) + np.mean(values[40:80])) / 2)
    rows = [(i, i, 2024, 2023, *[value] * 3) for i, value in enumerate(values)]
    schema = MEASURES_SCHEMA.replace(
        "g int", "id_estado long, ano_populacao int, ano_pib int"
    )
    *stable_rows, boundary_row = (
        compute_profile_agreement(create_df(spark, rows, schema), 30)
        .orderBy("id_fato")
        .collect()
    )
    assert {(row.stability, row.rival_cluster) for row in stable_rows} == {(1.0, None)}
    assert boundary_row.resample_agreement < 1
    assert {boundary_row.cluster, boundary_row.rival_cluster} == {0, 1}


def test_stability_reports_baseline_cluster_for_every_complete_fact(spark, odd_dir):
    result = clustering.profile_stability(spark, odd_dir)
    baseline = clustering.rank_and_cluster(spark, odd_dir).dropna(
        subset="pib_per_capita"
    )
    assert collect_sorted_tuples(result, "id_fato", "cluster") == collect_sorted_tuples(
        baseline, "id_fato", "cluster"
    )
    invariant_expr = (
        "stability BETWEEN 0 AND 1 AND (stability = 1) = (rival_cluster IS NULL)"
    )
    assert set(collect_sorted_tuples(result, F.expr(invariant_expr))) == {(True,)}
