"""Expected results of the warehouse queries, in DuckDB SQL.

SQL cannot predict a new fact's surrogate key or cluster assignment, so queries for loaded facts
return a null ``id_fato`` for new rows and omit the cluster columns.
"""

from regionlens.queries import common_sql as sql
from regionlens.queries.extraction_sql import BUNDLE_ERRORS
from regionlens.queries.jobs_sql import BUNDLE_FACTS

FACT_KEY = "id_estado, ano_populacao, ano_pib"


def _upsert_sql(target: str, source: str, key: str) -> str:
    return f"""(
        WITH accepted AS {source}
        FROM accepted UNION ALL BY NAME FROM {target} ANTI JOIN accepted USING ({key})
    )"""


def _accepted_regions_sql(batch: str) -> str:
    return f"""(
        WITH batch AS {batch}
        FROM batch b
        WHERE coalesce(length(sigla_regiao), 0) <= 10 AND length(nome_regiao) <= 100
          AND NOT EXISTS (FROM (FROM batch UNION ALL FROM stored_regions) o
                          WHERE o.nome_regiao = b.nome_regiao AND o.id_regiao <> b.id_regiao)
    )"""


def _accepted_states_sql(regions: str, batch: str = sql.STRICT_STATES) -> str:
    return f"""(
        WITH batch AS (SELECT * EXCLUDE (record_id) FROM {batch})
        FROM batch b
        WHERE length(sigla) <= 8 AND length(nome_estado) <= 150
          AND (id_regiao IS NULL OR id_regiao IN (SELECT id_regiao FROM {regions}))
          AND NOT EXISTS (FROM (FROM batch UNION ALL FROM stored_states) o
                          WHERE o.sigla = b.sigla AND o.id_estado <> b.id_estado)
    )"""


def _loaded_facts_sql(batch: str, states: str, load_date: str) -> str:
    accepted = f"""(
        SELECT s.id_fato, b.*, TIMESTAMP '{load_date}' AS data_carga,
               CASE WHEN s.id_fato IS NULL THEN 'inserted' ELSE 'updated' END AS action
        FROM {batch} b LEFT JOIN stored_facts s USING ({FACT_KEY})
        WHERE b.id_estado IN (SELECT id_estado FROM {states})
    )"""
    return _upsert_sql(
        "(SELECT *, 'kept' AS action FROM stored_facts) stored", accepted, FACT_KEY
    )


def _latest_bundle_records_sql(dataset: str, columns: str, predicate: str) -> str:
    return f"""(
        SELECT {columns} FROM {sql.explode_bundle_list(dataset)} listed
        WHERE bundle_id IN (FROM sound) AND e.id IS NOT NULL AND {predicate}
        QUALIFY row_number() OVER (PARTITION BY {sql.code("e.id")} ORDER BY bundle_id DESC, pos) = 1
    )"""


_ACCEPTED_REGIONS = _accepted_regions_sql(sql.STRICT_REGIONS)
_UPSERTED_REGIONS = _upsert_sql("stored_regions", _ACCEPTED_REGIONS, "id_regiao")
_UPSERTED_STATES = _upsert_sql(
    "stored_states", _accepted_states_sql(_UPSERTED_REGIONS), "id_estado"
)
_FACT_BATCH = f"""(
    SELECT codigo_estado AS id_estado, ano_populacao, ano_pib,
           CAST(populacao AS BIGINT) AS populacao, {sql.cents("pib_mil_reais")} AS pib_mil_reais,
           {sql.cents("pib_per_capita")} AS pib_per_capita, ranking_pib_per_capita
    FROM (SELECT *, {sql.rank()} AS ranking_pib_per_capita
          FROM {sql.JOINED_MEASURES}
          WHERE ano_populacao = 2024 AND populacao = trunc(populacao))
    QUALIFY row_number() OVER (
        PARTITION BY codigo_estado ORDER BY pop_record DESC, gdp_record DESC) = 1
)"""
_MEASURES = f"id_fato, {FACT_KEY}, populacao, pib_mil_reais"

LOADED_REGIONS = f"SELECT * FROM {_UPSERTED_REGIONS}"

LOADED_STATES = f"""
    SELECT * FROM {_upsert_sql("stored_states", _accepted_states_sql("stored_regions"), "id_estado")}
"""

REJECTED_STATES = f"""
    WITH batch AS {sql.STRICT_STATES}
    SELECT id_estado, record_id, sigla, nome_estado, id_regiao, concat_ws(',',
        CASE WHEN EXISTS (FROM (FROM batch UNION ALL BY NAME FROM stored_states) o
                          WHERE o.sigla = b.sigla AND o.id_estado <> b.id_estado)
             THEN 'state_sigla_unique' END,
        CASE WHEN length(sigla) > 8 THEN 'state_sigla_length' END,
        CASE WHEN length(nome_estado) > 150 THEN 'state_name_length' END,
        CASE WHEN id_regiao IS NOT NULL AND id_regiao NOT IN (SELECT id_regiao FROM stored_regions)
             THEN 'state_region_exists' END) AS reason
    FROM batch b
    WHERE id_estado NOT IN (SELECT id_estado FROM {_accepted_states_sql("stored_regions")})
"""

REGION_CHANGES = f"""
    SELECT ano_populacao, ano_pib, s.id_regiao AS from_region, n.id_regiao AS to_region,
           count(*) AS n_facts, CAST(coalesce(sum(populacao), 0) AS BIGINT) AS populacao,
           CAST(coalesce(sum(pib_mil_reais), 0) AS DECIMAL(28, 2)) AS pib_mil_reais
    FROM stored_facts
    JOIN stored_states s USING (id_estado)
    JOIN ({LOADED_STATES}) n USING (id_estado)
    WHERE s.id_regiao IS DISTINCT FROM n.id_regiao
    GROUP BY ALL
"""

RANKED_STORED_FACTS = f"""
    SELECT {_MEASURES}, {sql.cents("pib_per_capita")} AS pib_per_capita, ranking_pib_per_capita,
           data_carga
    FROM {sql.RANKED_FACTS}
"""

LOADED_FACTS = f"""
    SELECT {_MEASURES}, pib_per_capita, ranking_pib_per_capita, data_carga
    FROM {_loaded_facts_sql(_FACT_BATCH, "stored_states", "2025-07-01")}
"""

LOADED_INDICATORS = f"""
    SELECT id_fato, id_estado, sigla, nome_estado, r.id_regiao, sigla_regiao, nome_regiao,
           ano_populacao, ano_pib, populacao, pib_mil_reais, pib_per_capita,
           ranking_pib_per_capita, data_carga
    FROM {_loaded_facts_sql(_FACT_BATCH, _UPSERTED_STATES, "2025-07-01")} f
    JOIN {_UPSERTED_STATES} s USING (id_estado)
    LEFT JOIN {_UPSERTED_REGIONS} r ON r.id_regiao = s.id_regiao
"""

_LATEST_MEASURES_2024 = f"(FROM {sql.LATEST_MEASURES} WHERE ano_populacao = 2024)"
FACTS_AFTER_RESTART = f"""
    SELECT {_MEASURES}, data_carga
    FROM {_loaded_facts_sql(_LATEST_MEASURES_2024, _UPSERTED_STATES, "2025-07-02")}
"""

BACKFILLED_FACTS = f"""
    SELECT {_MEASURES}, data_carga, action
    FROM {_loaded_facts_sql(sql.LATEST_MEASURES, "stored_states", "2025-07-01")}
"""

LOAD_SUMMARIES = f"""
    WITH outcomes AS (
        SELECT 'regions' AS table_name,
               id_regiao IN (SELECT id_regiao FROM {_ACCEPTED_REGIONS}) AS accepted,
               id_regiao IN (SELECT id_regiao FROM stored_regions) AS known
        FROM {sql.STRICT_REGIONS}
        UNION ALL
        SELECT 'states', id_estado IN (SELECT id_estado FROM {_accepted_states_sql(_UPSERTED_REGIONS)}),
               id_estado IN (SELECT id_estado FROM stored_states)
        FROM {sql.STRICT_STATES}
        UNION ALL
        SELECT 'facts', id_estado IN (SELECT id_estado FROM {_UPSERTED_STATES}),
               id_estado IN (SELECT id_estado FROM stored_facts
                             WHERE ano_populacao = 2024 AND ano_pib = 2023)
        FROM {_FACT_BATCH}
    ),
    sizes AS (
        SELECT 'regions' AS table_name, count(*) AS rows_before FROM stored_regions
        UNION ALL SELECT 'states', count(*) FROM stored_states
        UNION ALL SELECT 'facts', count(*) FROM stored_facts
    )
    SELECT table_name, rows_before, count(*) FILTER (accepted AND NOT known) AS inserted,
           count(*) FILTER (accepted AND known) AS updated,
           count(*) FILTER (NOT accepted) AS rejected, rows_before + inserted AS rows_after
    FROM sizes LEFT JOIN outcomes USING (table_name)
    GROUP BY table_name, rows_before
"""

CONSTRAINT_VIOLATIONS = f"""
    WITH regions AS {_upsert_sql("stored_regions", sql.STRICT_REGIONS, "id_regiao")},
    states AS {_upsert_sql("stored_states", sql.STRICT_STATES, "id_estado")},
    counts (constraint_name, violations) AS (
        SELECT 'region_name_unique', count(*)
        FROM (FROM regions QUALIFY count(*) OVER (PARTITION BY nome_regiao) > 1)
        UNION ALL SELECT 'state_sigla_unique', count(*)
        FROM (FROM states QUALIFY count(*) OVER (PARTITION BY sigla) > 1)
        UNION ALL SELECT 'region_sigla_length', count(*)
        FROM regions WHERE length(sigla_regiao) > 10
        UNION ALL SELECT 'region_name_length', count(*) FROM regions WHERE length(nome_regiao) > 100
        UNION ALL SELECT 'state_sigla_length', count(*) FROM states WHERE length(sigla) > 8
        UNION ALL SELECT 'state_name_length', count(*) FROM states WHERE length(nome_estado) > 150
        UNION ALL SELECT 'state_region_exists', count(id_regiao)
        FROM states ANTI JOIN regions USING (id_regiao)
        UNION ALL SELECT 'fact_state_exists', count(*)
        FROM stored_facts ANTI JOIN states USING (id_estado)
    )
    SELECT *, violations = 0 AS passed FROM counts
"""

FACTS_IN_CURRENT_SCHEMA = f"""
    SELECT {_MEASURES}, CAST(NULL AS DECIMAL(18, 2)) AS pib_per_capita,
           CAST(NULL AS BIGINT) AS ranking_pib_per_capita, CAST(NULL AS INTEGER) AS cluster,
           CAST(NULL AS VARCHAR) AS perfil_cluster, data_carga
    FROM stored_facts
"""

PENDING_REVISIONS = f"""
    SELECT id_fato, {FACT_KEY}, s.populacao AS old_populacao, n.populacao AS new_populacao,
           n.populacao - s.populacao AS populacao_change, s.pib_mil_reais AS old_pib,
           n.pib_mil_reais AS new_pib,
           CAST(n.pib_mil_reais - s.pib_mil_reais AS DECIMAL(28, 2)) AS pib_change
    FROM stored_facts s JOIN {sql.LATEST_MEASURES} n USING ({FACT_KEY})
    WHERE id_estado IN (SELECT id_estado FROM stored_states)
      AND (s.populacao IS DISTINCT FROM n.populacao
           OR s.pib_mil_reais IS DISTINCT FROM n.pib_mil_reais)
"""

RANKED_VIEW = f"""
    SELECT id_fato, id_estado, sigla, nome_estado,
           CASE WHEN nome_regiao IS NOT NULL THEN id_regiao END AS id_regiao, sigla_regiao,
           nome_regiao, ano_populacao, ano_pib, populacao, pib_mil_reais, pib_per_capita,
           ranking_pib_per_capita, data_carga,
           row_number() OVER (
               ORDER BY ranking_pib_per_capita NULLS LAST, sigla, id_fato) AS sort_pos
    FROM {sql.INDICATORS}
"""

REGION_TOTALS = f"""
    SELECT ano_populacao, ano_pib, id_regiao, nome_regiao, count(*) AS n_facts,
           CAST(sum(populacao) AS BIGINT) AS populacao,
           CAST(sum(pib_mil_reais) AS DECIMAL(28, 2)) AS pib_mil_reais, max(data_carga) AS last_load
    FROM {sql.FACTS_WITH_KNOWN_LOCATION}
    GROUP BY ano_populacao, ano_pib, id_regiao, nome_regiao
"""

PUBLISHED_FACTS = f"""
    SELECT id_fato, id_estado, sigla, nome_estado, nome_regiao, ano_populacao, ano_pib, populacao,
           pib_mil_reais, data_carga
    FROM {sql.INDICATORS}
"""

PUBLISHED_RANKING = f"""
    WITH regions AS (
        FROM stored_regions
        QUALIFY count(*) OVER (PARTITION BY nome_regiao) = 1
            AND coalesce(length(sigla_regiao), 0) <= 10 AND length(nome_regiao) <= 100
    ),
    states AS (
        FROM stored_states
        QUALIFY count(*) OVER (PARTITION BY sigla) = 1
            AND length(sigla) <= 8 AND length(nome_estado) <= 150
    ),
    facts AS (FROM {sql.FACTS} QUALIFY id_fato = max(id_fato) OVER (PARTITION BY {FACT_KEY})),
    ranked AS (
        SELECT *, {sql.rank()} AS ranking_pib_per_capita
        FROM facts JOIN states USING (id_estado) LEFT JOIN regions USING (id_regiao)
    )
    SELECT row_number() OVER (
               ORDER BY ranking_pib_per_capita NULLS LAST, ranked.sigla, id_fato) AS sort_pos,
           id_fato, id_estado, nullif(sigla, '') AS sigla, nullif(nome_estado, '') AS nome_estado,
           nullif(nome_regiao, '') AS nome_regiao, ano_populacao, ano_pib, populacao, pib_mil_reais,
           pib_per_capita, ranking_pib_per_capita
    FROM ranked
"""

_BUNDLE_REGIONS = _latest_bundle_records_sql(
    "regioes",
    f"{sql.code('e.id')} AS id_regiao, e.sigla AS sigla_regiao, e.nome AS nome_regiao",
    "e.nome <> ''",
)
_BUNDLE_STATES = _latest_bundle_records_sql(
    "estados",
    f"{sql.code('e.id')} AS id_estado, e.sigla, e.nome AS nome_estado, "
    f"{sql.code('e.regiao.id')} AS id_regiao, pos AS record_id",
    "e.nome <> '' AND e.sigla <> ''",
)
_BUNDLE_BATCH = f"""(
    SELECT codigo_estado AS id_estado, ano_populacao, ano_pib,
           CAST(populacao AS BIGINT) AS populacao, {sql.cents("pib_mil_reais")} AS pib_mil_reais,
           {sql.cents("pib_per_capita")} AS pib_per_capita, ranking_pib_per_capita, bundle_id
    FROM ({BUNDLE_FACTS})
    WHERE bundle_id IN (FROM sound)
    QUALIFY row_number() OVER (PARTITION BY codigo_estado, ano_populacao, ano_pib
                               ORDER BY bundle_id DESC, pop_pos DESC, gdp_pos DESC) = 1
)"""
VALID_BUNDLE_FACTS = f"""
    WITH sound AS (SELECT bundle_id FROM ({BUNDLE_ERRORS}) WHERE passed),
    regions AS {_upsert_sql("stored_regions", _accepted_regions_sql(_BUNDLE_REGIONS), "id_regiao")},
    states AS {_upsert_sql("stored_states", _accepted_states_sql("regions", _BUNDLE_STATES), "id_estado")}
    SELECT {_MEASURES}, pib_per_capita, ranking_pib_per_capita, data_carga, bundle_id
    FROM {_loaded_facts_sql(_BUNDLE_BATCH, "states", "2025-07-01")}
"""
