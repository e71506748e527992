"""Expected final tables of the streaming queries, in DuckDB SQL."""

from regionlens.queries import common_sql as sql
from regionlens.queries.warehouse_sql import BACKFILLED_FACTS

INGESTED_OBSERVATIONS = f"""
    SELECT response_id, pos, dataset, ano, fetched_at, codigo_estado, amount
    FROM {sql.JSON_OBSERVATIONS}
"""

RUN_STATUS = f"""
    WITH datasets AS (
        SELECT run_id, dataset, count(*) AS n, count(*) FILTER (NOT good) AS bad,
               min(fetched_at) FILTER (good) AS arrived
        FROM {sql.RESPONSES}
        WHERE dataset IN ('populacao', 'pib', 'estados', 'regioes')
        GROUP BY run_id, dataset
    ),
    runs AS (
        SELECT run_id, CAST(sum(n) AS BIGINT) AS n_responses, CAST(sum(bad) AS BIGINT) AS n_bad,
               coalesce(list(dataset) FILTER (arrived IS NOT NULL), []) AS present,
               max(arrived) AS last_arrival
        FROM datasets
        GROUP BY run_id
    )
    SELECT run_id, n_responses, n_bad,
           coalesce(array_to_string(list_filter(['populacao', 'pib', 'estados', 'regioes'],
                                                lambda d: NOT list_contains(present, d)), ','), '')
               AS missing,
           CASE WHEN len(present) = 4 THEN last_arrival END AS ready_at
    FROM runs
"""

LATEST_POPULATION = f"""
    SELECT ano, codigo_estado, nome_estado, amount AS populacao, record_id, fetched_at
    FROM {sql.OBSERVATIONS}
    WHERE dataset = 'populacao'
    QUALIFY row_number() OVER (
        PARTITION BY ano, codigo_estado ORDER BY fetched_at DESC, record_id DESC) = 1
"""

REGIONAL_POPULATION = f"""
    SELECT ano, id_regiao, nome_regiao, count(*) AS quantidade_estados,
           sum(populacao) AS populacao,
           100 * sum(populacao) / nullif(sum(sum(populacao)) OVER (PARTITION BY ano), 0)
               AS percentual
    FROM ({LATEST_POPULATION})
    JOIN stored_states ON codigo_estado = id_estado
    JOIN stored_regions USING (id_regiao)
    GROUP BY ano, id_regiao, nome_regiao
"""

# New facts have a null ID here because SQL cannot predict the generated surrogate key.
CURRENT_MEASURES = f"SELECT * EXCLUDE (data_carga, action) FROM ({BACKFILLED_FACTS})"

DAILY_QUALITY = f"""
    SELECT dataset, CAST(fetched_at AS DATE) AS fetch_day, count(*) AS n_records,
           count(*) FILTER (codigo_estado IS NOT NULL AND amount IS NOT NULL) AS n_readable,
           count(*) FILTER (codigo_estado IS NULL) AS n_bad_code,
           count(*) FILTER (amount IS NULL) AS n_bad_amount
    FROM (SELECT DISTINCT * FROM {sql.PARSED_FEEDS})
    GROUP BY ALL
"""

CURRENT_STATES = f"""
    WITH listed AS (
        SELECT {sql.code("e.id")} AS id_estado, e.sigla AS sigla, e.nome AS nome_estado,
               {sql.code("e.regiao.id")} AS id_regiao, bundle_id
        FROM {sql.explode_bundle_list("estados")}
        WHERE id_estado IS NOT NULL AND e.sigla <> '' AND e.nome <> ''
        QUALIFY row_number() OVER (PARTITION BY id_estado ORDER BY bundle_id DESC, pos) = 1
    )
    FROM listed UNION ALL BY NAME FROM stored_states ANTI JOIN listed USING (id_estado)
"""

CURRENT_LEADERS = f"""
    WITH newest AS (
        SELECT p.ano_populacao, p.ano_pib, codigo_estado, bundle_id, p.amount AS populacao,
               g.amount AS pib_mil_reais, {sql.PER_CAPITA_EXPR} AS pib_per_capita
        FROM {sql.parse_bundle_observations("populacao")} p
        JOIN {sql.parse_bundle_observations("pib")} g USING (bundle_id, codigo_estado)
        QUALIFY row_number() OVER (PARTITION BY p.ano_populacao, p.ano_pib, codigo_estado
                                   ORDER BY bundle_id DESC, p.pos DESC, g.pos DESC) = 1
    )
    SELECT ano_populacao, ano_pib,
           row_number() OVER (PARTITION BY ano_populacao, ano_pib
                              ORDER BY pib_per_capita DESC, codigo_estado) AS sort_pos,
           codigo_estado, pib_per_capita, bundle_id
    FROM newest
    WHERE populacao <> 0
    QUALIFY sort_pos <= 15
"""
