"""DuckDB reference SQL for the cleaning queries."""

from regionlens.queries import common_sql as sql

REGION_DIMENSION = f"SELECT * FROM {sql.FILE_REGIONS}"

STATE_DIMENSION = (
    f"SELECT id_estado, sigla, nome_estado, id_regiao FROM {sql.FILE_STATES}"
)

CLEAN_OBSERVATIONS = f"""
    SELECT dataset, record_id, ano, codigo_estado, nome_estado, amount FROM {sql.OBSERVATIONS}
"""

YEARLY_FACTS = f"SELECT * EXCLUDE (pop_record, gdp_record) FROM {sql.JOINED_MEASURES}"

UNPARSEABLE_RECORDS = f"""
    SELECT dataset, record_id, ano, d1c, d1n, v,
           CASE WHEN codigo_estado IS NULL AND amount IS NULL THEN 'bad_both'
                WHEN codigo_estado IS NULL THEN 'bad_code'
                ELSE 'bad_amount' END AS reason
    FROM {sql.PARSED_FEEDS}
    WHERE codigo_estado IS NULL OR amount IS NULL
"""

MISPLACED_DECIMAL_POINTS = f"""
    WITH marked AS (
        SELECT *, regexp_extract(v, '([0-9]*)[.]([0-9]*)', ['head', 'tail']) AS digits,
               coalesce({sql.number("v")} <> amount, false)
               AND (length(digits['tail']) <> 3 OR length(digits['head']) NOT BETWEEN 1 AND 3
                    OR starts_with(digits['head'], '0')) AS suspect
        FROM {sql.OBSERVATIONS}
    )
    SELECT dataset, record_id, ano, codigo_estado, v, amount, {sql.number("v")} AS likely_amount,
           avg(amount) FILTER (NOT suspect) OVER (PARTITION BY dataset, codigo_estado)
               AS usual_amount,
           abs(likely_amount - usual_amount) < abs(amount - usual_amount) AS confirmed
    FROM marked
    QUALIFY suspect
"""

JOIN_COVERAGE = f"""
    WITH codes AS (SELECT DISTINCT dataset, ano, codigo_estado FROM {sql.OBSERVATIONS}),
    sides AS (
        SELECT year, p.dataset IS NOT NULL AS has_population, g.dataset IS NOT NULL AS has_gdp,
               codigo_estado IN (SELECT id_estado FROM stored_states) AS known
        FROM (SELECT *, ano AS year FROM codes WHERE dataset = 'populacao') p
        FULL JOIN (SELECT *, ano + 1 AS year FROM codes WHERE dataset = 'pib') g
            USING (year, codigo_estado)
    )
    SELECT year AS ano_populacao, year - 1 AS ano_pib,
           count(*) FILTER (has_population AND has_gdp) AS n_both,
           count(*) FILTER (NOT has_gdp) AS n_population_only,
           count(*) FILTER (NOT has_population) AS n_gdp_only,
           count(*) FILTER (has_population AND has_gdp AND NOT known) AS n_unknown,
           (SELECT count(*) FROM stored_states)
               - count(*) FILTER (has_population AND has_gdp AND known) AS n_missing
    FROM sides
    GROUP BY year
"""

REVISION_HISTORY = f"""
    WITH marked AS (
        SELECT *, amount IS DISTINCT FROM lag(amount) OVER series AS changed
        FROM (SELECT DISTINCT * FROM {sql.OBSERVATIONS})
        WINDOW series AS (PARTITION BY dataset, ano, codigo_estado ORDER BY fetched_at, record_id)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (changed) OVER series AS revision
        FROM marked
        WINDOW series AS (PARTITION BY dataset, ano, codigo_estado ORDER BY fetched_at, record_id)
    )
    SELECT dataset, ano, codigo_estado, revision, amount, count(*) AS n_records,
           min(fetched_at) AS valid_from,
           lead(min(fetched_at)) OVER (
               PARTITION BY dataset, ano, codigo_estado ORDER BY revision) AS valid_to
    FROM numbered
    GROUP BY dataset, ano, codigo_estado, revision, amount
"""

ROUTE_DIFFERENCES = f"""
    SELECT id_estado,
           CASE WHEN d.record_id IS NULL THEN 'file_only'
                WHEN d.record_id <> f.record_id THEN 'other_record'
                ELSE 'trimming' END AS difference,
           f.sigla AS file_sigla, f.nome_estado AS file_nome, f.id_regiao AS file_id_regiao,
           d.sigla AS db_sigla, d.nome_estado AS db_nome, d.id_regiao AS db_id_regiao
    FROM {sql.FILE_STATES} f
    LEFT JOIN {sql.STRICT_STATES} d USING (id_estado)
    WHERE f.sigla IS DISTINCT FROM d.sigla
       OR f.nome_estado IS DISTINCT FROM d.nome_estado
       OR f.id_regiao IS DISTINCT FROM d.id_regiao
"""
