"""DuckDB reference SQL for the extraction queries."""

from regionlens.queries import common_sql as sql

REQUEST_OUTCOMES = f"""
    WITH paths AS (
        SELECT run_id, 'populacao' AS dataset,
               '/values/t/6579/n3/all/v/9324/p/' || ano_populacao || '?formato=json' AS path
        FROM extract_runs
        UNION ALL
        SELECT run_id, 'pib', '/values/t/5938/n3/all/v/37/p/' || ano_pib || '?formato=json'
        FROM extract_runs
        UNION ALL SELECT run_id, 'estados', '/estados' FROM extract_runs
        UNION ALL SELECT run_id, 'regioes', '/regioes' FROM extract_runs
    ),
    requests AS (SELECT run_id, dataset, 'https://stats.example' || path AS url FROM paths),
    answers AS (
        FROM {sql.RESPONSES}
        QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY response_id) = 1
    )
    SELECT run_id, requests.dataset, url,
           CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN good THEN 'ok'
                ELSE 'invalid_json' END AS outcome,
           http_status, length(body) AS body_chars
    FROM requests LEFT JOIN answers USING (run_id, url)
"""

BUNDLE_SUMMARIES = f"""
    WITH sizes AS (
        SELECT run_id,
               max(len(elements)) FILTER (dataset = 'populacao') AS populacao,
               max(len(elements)) FILTER (dataset = 'pib') AS pib,
               max(len(elements)) FILTER (dataset = 'estados') AS estados,
               max(len(elements)) FILTER (dataset = 'regioes') AS regioes
        FROM {sql.FIRST_RESPONSES}
        WHERE good
        GROUP BY run_id
    )
    SELECT run_id, ano_populacao, ano_pib,
           CASE WHEN populacao IS NULL THEN 'populacao' WHEN pib IS NULL THEN 'pib'
                WHEN estados IS NULL THEN 'estados' WHEN regioes IS NULL THEN 'regioes'
           END AS failed_dataset,
           CASE WHEN failed_dataset IS NULL
                THEN strftime(started_at, 'extract_all_%Y%m%d_%H%M%S.json') END AS bundle_name,
           CASE WHEN failed_dataset IS NULL THEN populacao END AS n_populacao,
           CASE WHEN failed_dataset IS NULL THEN pib END AS n_pib,
           CASE WHEN failed_dataset IS NULL THEN estados END AS n_estados,
           CASE WHEN failed_dataset IS NULL THEN regioes END AS n_regioes
    FROM extract_runs LEFT JOIN sizes USING (run_id)
"""

SNAPSHOTS = f"""
    SELECT response_id, dataset,
           concat_ws('_', dataset, ano, strftime(fetched_at, '%Y%m%d_%H%M%S.json'))
               AS snapshot_name,
           body
    FROM {sql.RESPONSES}
    WHERE good
"""

SNAPSHOT_OBSERVATIONS = f"""
    SELECT response_id, pos, dataset, ano, codigo_estado, nome_estado, amount
    FROM {sql.JSON_OBSERVATIONS}
"""

SNAPSHOT_STATES = f"""
    SELECT response_id, {sql.code("id")} AS id_estado, pos, {sql.trim("sigla")} AS sigla,
           {sql.trim("nome")} AS nome_estado, {sql.code("region")} AS id_regiao
    FROM {sql.JSON_LOCALITIES}
    WHERE dataset = 'estados' AND id_estado IS NOT NULL AND sigla IS NOT NULL AND nome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, id_estado ORDER BY pos) = 1
"""

SNAPSHOT_REGIONS = f"""
    SELECT response_id, {sql.code("id")} AS id_regiao, pos, sigla AS sigla_regiao,
           nome AS nome_regiao
    FROM {sql.JSON_LOCALITIES}
    WHERE dataset = 'regioes' AND id_regiao IS NOT NULL AND nome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, id_regiao ORDER BY pos) = 1
"""

REPLAYED_FACTS = f"""
    WITH newest AS (
        FROM {sql.JSON_OBSERVATIONS}
        QUALIFY row_number() OVER (PARTITION BY dataset, ano, codigo_estado
                                   ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
    ),
    facts AS (
        SELECT p.codigo_estado, p.ano AS ano_populacao, g.ano AS ano_pib, p.amount AS populacao,
               g.amount AS pib_mil_reais, {sql.PER_CAPITA_EXPR} AS pib_per_capita
        FROM newest p JOIN newest g ON p.codigo_estado = g.codigo_estado AND p.ano = g.ano + 1
        WHERE p.dataset = 'populacao' AND g.dataset = 'pib'
    )
    SELECT *, {sql.rank()} AS ranking_pib_per_capita FROM facts
"""

PAYLOAD_VALIDATION_RESULTS = f"""
    WITH counts AS (
        SELECT response_id, count(*) AS n_records,
               count(*) FILTER (codigo_estado IS NOT NULL AND amount IS NOT NULL) AS n_readable,
               bool_or(list_contains(keys, 'D1C')) AND bool_or(list_contains(keys, 'V')) AS keyed
        FROM (SELECT *, list_transform(json_keys, lambda k: {sql.trim("k")}) AS keys
              FROM {sql.JSON_FEED_RECORDS})
        GROUP BY response_id
    )
    SELECT response_id, dataset,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN NOT good THEN 'invalid_json'
                WHEN counts.n_records IS NULL THEN 'no_records'
                WHEN NOT keyed THEN 'missing_fields'
                WHEN counts.n_readable = 0 THEN 'no_values'
                ELSE 'ok' END AS verdict,
           coalesce(n_records, 0) AS n_records, coalesce(n_readable, 0) AS n_readable
    FROM {sql.RESPONSES} r LEFT JOIN counts USING (response_id)
    WHERE dataset IN ('populacao', 'pib')
"""

BUNDLE_ERRORS = f"""
    WITH findings AS (
        SELECT bundle_id, 'regioes' AS dataset, {sql.code("e.id")} IS NULL AS faulty
        FROM {sql.explode_bundle_list("regioes")}
        WHERE e.id IS NOT NULL AND e.nome <> ''
        UNION ALL
        SELECT bundle_id, 'estados', {sql.code("e.id")} IS NULL
               OR (e.regiao.id IS NOT NULL AND {sql.code("e.regiao.id")} IS NULL)
        FROM {sql.explode_bundle_list("estados")}
        WHERE e.id IS NOT NULL AND e.nome <> '' AND e.sigla <> ''
        UNION ALL
        SELECT bundle_id, 'populacao', amount <> trunc(amount)
        FROM {sql.parse_bundle_observations("populacao")}
        UNION ALL
        SELECT bundle_id, 'pib', false FROM {sql.parse_bundle_observations("pib")}
    ),
    bundles AS (
        SELECT bundle_id,
               CAST(populacao IS NULL AS BIGINT) + CAST(pib IS NULL AS BIGINT)
               + CAST(estados IS NULL AS BIGINT) + CAST(regioes IS NULL AS BIGINT)
                   AS missing_payloads
        FROM raw_bundles
    )
    SELECT bundle_id, missing_payloads,
           count(*) FILTER (faulty AND dataset IN ('regioes', 'estados')) AS bad_ids,
           count(*) FILTER (dataset = 'estados') AS n_states,
           count(*) FILTER (dataset = 'populacao') AS n_populacao,
           count(*) FILTER (dataset = 'pib') AS n_pib,
           count(*) FILTER (faulty AND dataset = 'populacao') AS fractional,
           missing_payloads = 0 AND bad_ids = 0 AND fractional = 0
               AND n_states > 0 AND n_populacao > 0 AND n_pib > 0 AS passed
    FROM bundles LEFT JOIN findings USING (bundle_id)
    GROUP BY bundle_id, missing_payloads
"""

KEY_USAGE = f"""
    SELECT dataset, json_key, count(*) AS n_records, count(DISTINCT response_id) AS n_responses,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           (dataset IN ('populacao', 'pib') AND {sql.trim("json_key")} IN ('D1C', 'D1N', 'V'))
           OR (dataset IN ('regioes', 'estados')
               AND lower({sql.trim("json_key")}) IN ('id', 'sigla', 'nome'))
           OR (dataset = 'estados' AND lower({sql.trim("json_key")}) = 'regiao') AS recognized
    FROM (SELECT *, unnest(list_distinct(json_keys)) AS json_key FROM {sql.JSON_RECORDS})
    GROUP BY dataset, json_key
"""
