"""Tests for the stability of each fact's cluster assignment across trials."""

from regionlens.clustering.stability import compute_profile_agreement
from tests.support.kmeans import MEASURES
from tests.support.tables import collect_sorted_tuples


def test_profile_agreement_is_computed_without_explode_or_shuffle(spark, capsys):
    facts = spark.range(81, numPartitions=2).selectExpr(
        "id AS id_fato",
        "id AS id_estado",
        "int(2022 + id div 40) AS ano_populacao",
        "int(2021 + id div 40) AS ano_pib",
        *(f"power(3, id % 4) AS {name}" for name in MEASURES),
    )
    result = compute_profile_agreement(facts, trials=3)
    expected = [(fact_id, fact_id % 4, 1.0, None) for fact_id in range(81)]
    assert (
        sorted(
            collect_sorted_tuples(
                result, "id_fato", "cluster", "stability", "rival_cluster"
            )
        )
        == expected
    )
    result.explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Generate" not in plan and "Exchange" not in plan
