"""Expected results of the end-to-end jobs, in DuckDB SQL. Cluster columns are omitted."""

from regionlens.queries import common_sql as sql
from regionlens.queries.extraction_sql import SNAPSHOT_REGIONS, SNAPSHOT_STATES

_INDICATORS_BY_RUN = f"""(
    WITH payloads AS (
        SELECT run_id, response_id
        FROM {sql.FIRST_RESPONSES}
        WHERE good AND dataset IN ('populacao', 'pib', 'estados', 'regioes')
        QUALIFY count(*) OVER (PARTITION BY run_id) = 4
    ),
    observations AS (FROM {sql.JSON_OBSERVATIONS} o SEMI JOIN payloads USING (response_id)),
    states AS (FROM ({SNAPSHOT_STATES}) s JOIN payloads USING (response_id)),
    regions AS (FROM ({SNAPSHOT_REGIONS}) r JOIN payloads USING (response_id)),
    pairs AS (
        SELECT run_id, codigo_estado AS id_estado, p.amount AS populacao, g.amount AS pib_mil_reais,
               p.pos AS pop_pos, g.pos AS gdp_pos
        FROM observations p JOIN observations g USING (run_id, codigo_estado)
        WHERE p.dataset = 'populacao' AND g.dataset = 'pib'
    )
    SELECT pairs.*, ano_populacao, ano_pib, {sql.PER_CAPITA_EXPR} AS pib_per_capita, sigla, nome_estado,
           id_regiao, sigla_regiao, nome_regiao
    FROM pairs
    JOIN extract_runs USING (run_id)
    LEFT JOIN states USING (run_id, id_estado)
    LEFT JOIN regions USING (run_id, id_regiao)
)"""

RANKED_FACTS_BY_RUN = f"""
    SELECT run_id, pop_pos, gdp_pos, id_estado AS codigo_estado, ano_populacao, ano_pib, populacao,
           pib_mil_reais, pib_per_capita, {sql.rank("run_id")} AS ranking_pib_per_capita, sigla,
           nome_estado, id_regiao, nome_regiao
    FROM {_INDICATORS_BY_RUN}
"""

REGIONS_BY_RUN = f"""
    SELECT run_id, ano_populacao, ano_pib, id_regiao, sigla_regiao, nome_regiao,
           sum(populacao) AS populacao, sum(pib_mil_reais) AS pib_mil_reais,
           avg(pib_per_capita) AS pib_per_capita_medio, count(*) AS quantidade_estados
    FROM {_INDICATORS_BY_RUN}
    WHERE id_regiao IS NOT NULL
    GROUP BY run_id, ano_populacao, ano_pib, id_regiao, sigla_regiao, nome_regiao
"""

FILE_INDICATORS = f"""
    SELECT codigo_estado, ano_populacao, ano_pib, populacao, pib_mil_reais, pib_per_capita,
           {sql.rank()} AS ranking_pib_per_capita, id_estado, sigla, s.nome_estado, id_regiao,
           sigla_regiao, nome_regiao
    FROM {sql.JOINED_MEASURES} p
    LEFT JOIN {sql.FILE_STATES} s ON codigo_estado = id_estado
    LEFT JOIN {sql.FILE_REGIONS} r USING (id_regiao)
    WHERE ano_populacao = 2024
"""

ANALYSIS_VIEW_REGIONS = f"""
    SELECT id_regiao, CAST(NULL AS VARCHAR) AS sigla_regiao, nome_regiao,
           CAST(coalesce(sum(populacao), 0) AS BIGINT) AS populacao,
           CAST(coalesce(sum(pib_mil_reais), 0) AS DECIMAL(28, 2)) AS pib_mil_reais,
           avg(pib_per_capita) AS pib_per_capita_medio, count(*) AS quantidade_estados,
           row_number() OVER (ORDER BY avg(pib_per_capita) DESC NULLS LAST, id_regiao) AS sort_pos
    FROM {sql.ANALYSIS_VIEW}
    WHERE id_regiao IS NOT NULL
    GROUP BY id_regiao, nome_regiao
"""

BUNDLE_FACTS = f"""
    WITH pairs AS (
        SELECT bundle_id, p.pos AS pop_pos, g.pos AS gdp_pos, codigo_estado,
               {sql.trim("p.e.d1n")} AS nome_estado, p.ano_populacao, p.ano_pib,
               p.amount AS populacao, g.amount AS pib_mil_reais, {sql.PER_CAPITA_EXPR} AS pib_per_capita
        FROM {sql.parse_bundle_observations("populacao")} p
        JOIN {sql.parse_bundle_observations("pib")} g USING (bundle_id, codigo_estado)
    )
    SELECT *, {sql.rank("bundle_id")} AS ranking_pib_per_capita FROM pairs
"""
