"""DuckDB reference SQL for the clustering features."""

from regionlens.queries import common_sql as sql


def _z_score_sql(measure: str) -> str:
    has_variance = f"min({measure}) OVER vintage < max({measure}) OVER vintage"
    z_score = f"({measure} - avg({measure}) OVER vintage) / stddev_pop({measure}) OVER vintage"
    return f"CASE WHEN {has_variance} THEN {z_score} ELSE 0 END"


Z_SCORES = f"""
    SELECT id_fato, ano_populacao, ano_pib, {_z_score_sql("populacao")} AS z_populacao,
           {_z_score_sql("pib_mil_reais")} AS z_pib, {_z_score_sql("pib_per_capita")} AS z_per_capita
    FROM {sql.COMPLETE_FACTS}
    WINDOW vintage AS (PARTITION BY ano_populacao, ano_pib)
"""
