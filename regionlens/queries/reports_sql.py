"""Expected results of the report queries, in DuckDB SQL."""

from regionlens.queries import common_sql as sql
from regionlens.queries.jobs_sql import FILE_INDICATORS

DEVELOPMENT_RANKING = f"""
    SELECT row_number() OVER (
               ORDER BY ranking_pib_per_capita NULLS LAST, id_estado, id_fato) AS sort_pos,
           id_fato, id_estado, nullif(sigla, '') AS sigla, nullif(nome_estado, '') AS nome_estado,
           id_regiao, nullif(nome_regiao, '') AS nome_regiao, ano_populacao, ano_pib, populacao,
           pib_mil_reais, pib_per_capita, ranking_pib_per_capita
    FROM {sql.ANALYSIS_VIEW}
"""

FILE_ROUTE_REGIONS = f"""
    SELECT id_regiao, nullif(any_value(sigla_regiao), '') AS sigla_regiao,
           nullif(any_value(nome_regiao), '') AS nome_regiao, sum(populacao) AS populacao,
           sum(pib_mil_reais) AS pib_mil_reais, avg(pib_per_capita) AS pib_per_capita_medio,
           count(*) AS quantidade_estados,
           row_number() OVER (ORDER BY avg(pib_per_capita) DESC NULLS LAST, id_regiao) AS sort_pos
    FROM ({FILE_INDICATORS})
    WHERE id_regiao IS NOT NULL
    GROUP BY id_regiao
"""

REFRESHED_REGIONS = f"""
    SELECT ano_populacao, ano_pib, id_regiao,
           CAST(coalesce(sum(populacao), 0) AS BIGINT) AS populacao,
           CAST(coalesce(sum(pib_mil_reais), 0) AS DECIMAL(28, 2)) AS pib_mil_reais,
           avg(pib_per_capita) AS pib_per_capita_medio, count(*) AS quantidade_estados,
           coalesce(max(max(data_carga)) OVER (PARTITION BY ano_populacao, ano_pib)
                    >= TIMESTAMP '2024-10-15', false) AS refreshed
    FROM {sql.FACTS_WITH_KNOWN_LOCATION}
    GROUP BY ano_populacao, ano_pib, id_regiao
"""

REGION_COMPARISON = f"""
    WITH regions AS (
        SELECT ano_populacao, ano_pib, id_regiao, nome_regiao, count(*) AS quantidade_estados,
               CAST(sum(populacao) AS BIGINT) AS populacao,
               CAST(sum(pib_mil_reais) AS DECIMAL(28, 2)) AS pib_mil_reais,
               avg(pib_per_capita) AS pib_per_capita_medio
        FROM {sql.FACTS_WITH_KNOWN_LOCATION}
        WHERE pib_per_capita IS NOT NULL
        GROUP BY ano_populacao, ano_pib, id_regiao, nome_regiao
    )
    SELECT *, {sql.PER_CAPITA_EXPR} AS pib_per_capita_pooled,
           100.0 * populacao / nullif(sum(populacao) OVER vintage, 0) AS population_pct,
           100 * CAST(pib_mil_reais AS DOUBLE) / nullif(sum(pib_mil_reais) OVER vintage, 0)
               AS gdp_pct,
           dense_rank() OVER (vintage ORDER BY pib_per_capita_medio DESC) AS region_rank
    FROM regions
    WINDOW vintage AS (PARTITION BY ano_populacao, ano_pib)
"""

RICHEST_STATES = f"""
    SELECT ano_populacao, ano_pib,
           row_number() OVER (PARTITION BY ano_populacao, ano_pib
                              ORDER BY ranking_pib_per_capita NULLS LAST, id_estado) AS sort_pos,
           ranking_pib_per_capita, id_estado, sigla, nome_estado, nome_regiao, pib_per_capita
    FROM {sql.ANALYSIS_VIEW}
    QUALIFY sort_pos <= 15
"""

RICHEST_STATES_PER_REGION = f"""
    SELECT ano_populacao, ano_pib, id_regiao,
           row_number() OVER (region ORDER BY pib_per_capita DESC, id_estado) AS sort_pos,
           id_estado, sigla, pib_per_capita, ranking_pib_per_capita,
           avg(pib_per_capita) OVER region AS region_mean
    FROM {sql.FACTS_WITH_KNOWN_LOCATION}
    WHERE pib_per_capita IS NOT NULL
    WINDOW region AS (PARTITION BY ano_populacao, ano_pib, id_regiao)
    QUALIFY sort_pos <= 5
"""

LATEST_INDICATORS = f"""
    WITH newest AS (
        FROM {sql.FACTS}
        WHERE pib_per_capita IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id_estado ORDER BY ano_populacao DESC, ano_pib DESC) = 1
    )
    SELECT id_estado, sigla, nome_regiao, ano_populacao, ano_pib, populacao, pib_mil_reais,
           pib_per_capita, {sql.rank("true")} AS ranking_pib_per_capita
    FROM stored_states
    LEFT JOIN stored_regions USING (id_regiao)
    LEFT JOIN newest USING (id_estado)
"""

FACTS_WITH_DIMENSIONS = f"""
    SELECT id_fato, id_estado, ano_populacao, ano_pib, populacao, pib_mil_reais, data_carga, sigla,
           nome_estado, id_regiao, nome_regiao, pib_per_capita
    FROM {sql.ANALYSIS_VIEW}
"""

ROW_COUNTS = """
    SELECT 'dim_regiao' AS table_name, count(*) AS n_rows FROM stored_regions
    UNION ALL SELECT 'dim_estado', count(*) FROM stored_states
    UNION ALL SELECT 'fato_indicadores', count(*) FROM stored_facts
"""

NULL_COUNTS = f"""
    WITH filled AS (SELECT count(COLUMNS(*)) FROM ({FACTS_WITH_DIMENSIONS}))
    SELECT column_name, (SELECT count(*) FROM stored_facts) - n_filled AS n_null,
           (SELECT count(*) FROM stored_facts) AS n_rows
    FROM (UNPIVOT filled ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
"""
