"""DuckDB reference SQL for the chart queries."""

from regionlens.queries import common_sql as sql


def _round_one_decimal_sql(value: str) -> str:
    return f"round_even(({value}) * 10, 0) / 10"


def _place(measure: str) -> str:
    return f"row_number() OVER (ORDER BY {measure} NULLS LAST, id_estado, id_fato) AS sort_pos"


def _chart_summary_sql(chart_name: str, value_column: str, query: str) -> str:
    return f"""
        SELECT '{chart_name}' AS chart, count(*) AS n_rows, coalesce(sum({value_column}), 0) AS total
        FROM ({query})
    """


_GDP_IN_MILLIONS = "round_even(CAST(pib_mil_reais AS DOUBLE) / 1000, 0)"
_REGIONS = f"""(
    SELECT nome_regiao, CAST(coalesce(sum(populacao), 0) AS BIGINT) AS populacao,
           avg(pib_mil_reais) AS pib_mil_reais
    FROM {sql.FACTS_WITH_KNOWN_LOCATION}
    GROUP BY nome_regiao
)"""

POPULATION_BY_STATE = f"""
    SELECT id_fato, sigla, populacao, populacao / 1e6 AS populacao_milhoes, {_place("populacao")}
    FROM {sql.INDICATORS}
"""

POPULATION_BY_REGION = f"""
    SELECT nome_regiao, populacao, {_round_one_decimal_sql("populacao / 1e6")} AS populacao_milhoes,
           row_number() OVER (ORDER BY populacao DESC, nome_regiao) AS sort_pos
    FROM {_REGIONS}
"""

POPULATION_SHARE = f"""
    SELECT nome_regiao, populacao, {_round_one_decimal_sql("share * 100")} AS percentual,
           row_number() OVER (ORDER BY nome_regiao) AS sort_pos
    FROM (SELECT *, populacao / nullif(sum(populacao) OVER (), 0) AS share FROM {_REGIONS})
"""

GDP_BY_STATE = f"""
    SELECT id_fato, sigla, CAST(pib_mil_reais AS DOUBLE) AS pib_mil_reais,
           {_GDP_IN_MILLIONS} AS pib_milhoes, {_place("pib_mil_reais")}
    FROM {sql.INDICATORS}
"""

MEAN_GDP_BY_REGION = f"""
    SELECT nome_regiao, pib_mil_reais, {_round_one_decimal_sql("pib_mil_reais / 1e6")} AS pib_medio_bilhoes,
           row_number() OVER (ORDER BY pib_mil_reais DESC NULLS LAST, nome_regiao) AS sort_pos
    FROM {_REGIONS}
"""

PER_CAPITA_RANKING = f"""
    SELECT id_fato, sigla, pib_per_capita, nome_regiao, {_place("pib_per_capita")}
    FROM {sql.INDICATORS}
"""

POPULATION_VS_GDP = f"""
    SELECT id_fato, {_round_one_decimal_sql("populacao / 1e6")} AS populacao_milhoes,
           {_GDP_IN_MILLIONS} AS pib_milhoes, nome_regiao
    FROM {sql.INDICATORS}
"""

STATE_MEANS = f"""
    SELECT sigla, nome_regiao, count(*) AS n_facts, avg(populacao / 1e6) AS populacao_milhoes,
           avg({_GDP_IN_MILLIONS}) AS pib_milhoes, avg(pib_per_capita) AS pib_per_capita
    FROM {sql.INDICATORS}
    GROUP BY id_estado, sigla, nome_regiao
"""

CHART_SUMMARIES = "UNION ALL".join(
    [
        _chart_summary_sql(
            "populacao_estados", "populacao_milhoes", POPULATION_BY_STATE
        ),
        _chart_summary_sql(
            "populacao_regiao", "populacao_milhoes", POPULATION_BY_REGION
        ),
        _chart_summary_sql(
            "percentual_populacao_regiao", "percentual", POPULATION_SHARE
        ),
        _chart_summary_sql("pib_estados", "pib_milhoes", GDP_BY_STATE),
        _chart_summary_sql("pib_medio_regiao", "pib_medio_bilhoes", MEAN_GDP_BY_REGION),
        _chart_summary_sql(
            "ranking_pib_per_capita", "pib_per_capita", PER_CAPITA_RANKING
        ),
        _chart_summary_sql("relacao_populacao_pib", "pib_milhoes", POPULATION_VS_GDP),
    ]
)

GRID_COUNTS = f"""
    SELECT ano_populacao, ano_pib, id_regiao,
           CAST(floor(populacao / 500000) AS BIGINT) AS population_cell,
           CAST(floor(pib_mil_reais / 25000000) AS BIGINT) AS gdp_cell, count(*) AS n_facts,
           avg(populacao) AS mean_populacao, avg(pib_mil_reais) AS mean_pib_mil_reais
    FROM {sql.FACTS_WITH_KNOWN_LOCATION}
    WHERE populacao IS NOT NULL AND pib_mil_reais IS NOT NULL
    GROUP BY ALL
"""
