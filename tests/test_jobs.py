"""Test job results and output files end to end."""

from dataclasses import replace

import pytest
from regionlens.queries import charts_sql, jobs, jobs_sql
from regionlens.sources.tables import read_raw_records, read_table
from tests.support.kmeans import assert_valid_profiles
from tests.support.tables import (
    assert_same_table,
    read_csv_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

TABLES = {"dim_regiao", "dim_estado", "fato_indicadores"}
REPORTS = {"ranking_desenvolvimento", "indicadores_regiao"}
CHARTS = {
    "populacao_estados": charts_sql.POPULATION_BY_STATE,
    "populacao_regiao": charts_sql.POPULATION_BY_REGION,
    "percentual_populacao_regiao": charts_sql.POPULATION_SHARE,
    "pib_estados": charts_sql.GDP_BY_STATE,
    "pib_medio_regiao": charts_sql.MEAN_GDP_BY_REGION,
    "ranking_pib_per_capita": charts_sql.PER_CAPITA_RANKING,
    "relacao_populacao_pib": charts_sql.POPULATION_VS_GDP,
}


def list_entry_names(directory):
    return {path.name for path in directory.iterdir()}


def column(csv_dir, col_name):
    return [row[col_name] for row in read_csv_rows(csv_dir)]


@pytest.mark.parametrize(
    ("query", "statement", "group"),
    [
        (jobs.run_file_route, jobs_sql.FILE_INDICATORS, ["ano_pib"]),
        (jobs.transform_bundles, jobs_sql.BUNDLE_FACTS, ["bundle_id"]),
        (jobs.transform_raw_zone, jobs_sql.RANKED_FACTS_BY_RUN, ["run_id"]),
    ],
    ids=["run_file_route", "transform_bundles", "transform_raw_zone"],
)
def test_facts_match_sql_and_profiles_are_valid(
    spark, data_dir, query, statement, group
):
    facts = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, statement)
    assert_same_table(facts.select(expected.column_names), expected)
    assert_valid_profiles(facts.to_pandas(), group)


def test_rejects_input_with_missing_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    (tmp_path / "raw_gdp.parquet").write_bytes(
        (tmp_path / "raw_regions.parquet").read_bytes()
    )
    with pytest.raises(
        ValueError, match="raw_gdp needs the missing columns: ano, d1c, d1n, v"
    ):
        read_raw_records(spark, input_dir)
