"""DuckDB reference SQL for the exact analysis queries."""

from regionlens.queries import common_sql as sql

_VINTAGE_COLUMNS = "ano_populacao, ano_pib"


def _average_rank_sql(measure: str) -> str:
    min_rank = f"rank() OVER (PARTITION BY {_VINTAGE_COLUMNS} ORDER BY {measure})"
    return f"{min_rank} + (count(*) OVER (PARTITION BY {_VINTAGE_COLUMNS}, {measure}) - 1) / 2"


def _correlation_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _snap_to_zero_sql(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-12 THEN 0 ELSE {value} END"


RANK_CHANGES = f"""
    WITH facts AS {sql.COMPLETE_FACTS}
    SELECT f.id_estado, f.ano_populacao, f.ano_pib, f.pib_per_capita, f.ranking_pib_per_capita,
           p.pib_per_capita AS previous_per_capita, p.ranking_pib_per_capita AS previous_rank,
           p.ranking_pib_per_capita - f.ranking_pib_per_capita AS places_gained,
           f.pib_per_capita / nullif(p.pib_per_capita, 0) AS growth_factor
    FROM facts f
    LEFT JOIN facts p ON p.id_estado = f.id_estado
                     AND p.ano_populacao = f.ano_populacao - 1 AND p.ano_pib = f.ano_pib - 1
"""

CONVERGENCE = f"""
    SELECT {_VINTAGE_COLUMNS}, count(*) AS n_states, geomean(growth_factor) AS typical_growth_factor,
           CASE WHEN count(DISTINCT previous_per_capita) > 1
                THEN regr_slope(ln(growth_factor), ln(previous_per_capita)) END AS beta,
           stddev_pop(ln(previous_per_capita)) AS previous_spread,
           stddev_pop(ln(pib_per_capita)) AS spread
    FROM ({RANK_CHANGES})
    WHERE pib_per_capita > 0 AND previous_per_capita > 0
    GROUP BY {_VINTAGE_COLUMNS}
"""

SIZE_CORRELATIONS = f"""
    SELECT {_VINTAGE_COLUMNS}, count(*) AS n_facts,
           {_correlation_sql("populacao", "pib_mil_reais")} AS pearson_gdp,
           {_correlation_sql("populacao", "pib_per_capita")} AS pearson_per_capita,
           {_correlation_sql("by_population", "by_gdp")} AS spearman_gdp,
           {_correlation_sql("by_population", "by_ratio")} AS spearman_per_capita
    FROM (SELECT *, {_average_rank_sql("populacao")} AS by_population,
                 {_average_rank_sql("pib_mil_reais")} AS by_gdp, {_average_rank_sql("pib_per_capita")} AS by_ratio
          FROM {sql.COMPLETE_FACTS})
    GROUP BY {_VINTAGE_COLUMNS}
"""

PER_CAPITA_BY_DECILE = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (vintage ORDER BY populacao, id_estado) - 1 AS place,
               count(*) OVER vintage AS n
        FROM {sql.COMPLETE_FACTS}
        WINDOW vintage AS (PARTITION BY {_VINTAGE_COLUMNS})
    )
    SELECT {_VINTAGE_COLUMNS}, CAST(1 + 10 * place // n AS INTEGER) AS decile, count(*) AS n_facts,
           min(populacao) AS min_populacao, max(populacao) AS max_populacao,
           avg(pib_per_capita) AS mean_per_capita, median(pib_per_capita) AS median_per_capita
    FROM placed
    GROUP BY ALL
"""

GDP_POPULATION_REGRESSION = f"""
    WITH points AS (
        SELECT *, ln(populacao) AS x, ln(pib_mil_reais) AS y
        FROM (FROM stored_facts WHERE populacao > 0 AND pib_mil_reais > 0)
    ),
    lines AS (
        SELECT {_VINTAGE_COLUMNS}, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
               pow({_correlation_sql("x", "y")}, 2) AS r_squared
        FROM points
        GROUP BY {_VINTAGE_COLUMNS}
        HAVING count(DISTINCT populacao) > 1
    )
    SELECT id_fato, id_estado, {_VINTAGE_COLUMNS}, slope, r_squared,
           exp(intercept + slope * x) AS expected_pib, pib_mil_reais / expected_pib AS performance
    FROM points JOIN lines USING ({_VINTAGE_COLUMNS})
"""

# The Gini index is computed as 1 - 2 * (area under the Lorenz curve).
INEQUALITY_INDICES = f"""
    WITH shares AS (
        SELECT *, populacao / sum(populacao) OVER vintage AS p,
               pib_mil_reais / sum(pib_mil_reais) OVER vintage AS g
        FROM {sql.FACTS_WITH_KNOWN_LOCATION}
        WHERE populacao > 0 AND pib_mil_reais > 0
        WINDOW vintage AS (PARTITION BY {_VINTAGE_COLUMNS})
    ),
    curve AS (
        SELECT *, sum(g) OVER (PARTITION BY {_VINTAGE_COLUMNS} ORDER BY pib_per_capita, id_fato) AS lorenz,
               sum(g) OVER region / sum(p) OVER region AS region_level
        FROM shares
        WINDOW region AS (PARTITION BY {_VINTAGE_COLUMNS}, id_regiao)
    )
    SELECT {_VINTAGE_COLUMNS}, count(*) AS n_facts, count(DISTINCT id_regiao) AS n_regions,
           {_snap_to_zero_sql("1 - sum(p * (2 * lorenz - g))")} AS gini,
           {_snap_to_zero_sql("sum(g * ln(g / p))")} AS theil,
           {_snap_to_zero_sql("sum(g * ln(region_level))")} AS theil_between
    FROM curve
    GROUP BY {_VINTAGE_COLUMNS}
"""

GROWTH_DECOMPOSITION = f"""
    SELECT n.ano_populacao, n.ano_pib, n.id_regiao, count(*) AS n_states,
           CAST(sum(n.pib_mil_reais - o.pib_mil_reais) AS DOUBLE) AS pib_change,
           sum((n.populacao - o.populacao) * (n.pib_per_capita + o.pib_per_capita)) / 2000
               AS from_population,
           sum((n.pib_per_capita - o.pib_per_capita) * (n.populacao + o.populacao)) / 2000
               AS from_per_capita
    FROM {sql.FACTS_WITH_KNOWN_LOCATION} n
    JOIN {sql.COMPLETE_FACTS} o
      ON (o.id_estado, o.ano_populacao + 1, o.ano_pib + 1)
       = (n.id_estado, n.ano_populacao, n.ano_pib)
    WHERE n.pib_per_capita IS NOT NULL
    GROUP BY ALL
"""

LEADING_STATES = f"""
    WITH figures AS (
        SELECT *, 'populacao' AS measure, CAST(populacao AS DECIMAL(30, 2)) AS figure
        FROM {sql.FACTS_WITH_KNOWN_LOCATION}
        UNION ALL SELECT *, 'pib', pib_mil_reais FROM {sql.FACTS_WITH_KNOWN_LOCATION}
    ),
    ordered AS (
        SELECT *, row_number() OVER largest AS place, sum(figure) OVER largest AS so_far,
               sum(figure) OVER (PARTITION BY {_VINTAGE_COLUMNS}, id_regiao, measure) AS total
        FROM figures
        WHERE figure > 0
        WINDOW largest AS (
            PARTITION BY {_VINTAGE_COLUMNS}, id_regiao, measure ORDER BY figure DESC, id_estado)
    )
    SELECT {_VINTAGE_COLUMNS}, id_regiao, measure, count(*) AS n_facts,
           arg_min(id_estado, place) AS leader_id_estado, arg_min(sigla, place) AS leader_sigla,
           100 * max(figure) / sum(figure) AS leader_pct,
           min(place) FILTER (2 * so_far >= total) AS n_for_half, avg(figure) AS mean_value,
           avg(figure) FILTER (place > 1) AS mean_without_leader
    FROM ordered
    GROUP BY ALL
"""
