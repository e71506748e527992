"""DuckDB SQL fragments shared by the reference queries in the other ``*_sql`` modules.

The queries use plain window functions and joins and share no code with the Spark jobs, so the
tests can compare two independent implementations.
"""

from __future__ import annotations


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a number, or null if invalid."""
    pattern = r"[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*"
    value = rf"try_cast(regexp_replace({text}, '\s', '', 'g') AS DOUBLE)"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND abs({value}) < 1e13"
    return f"CASE WHEN {is_valid} THEN {value} END"


def code(text: str) -> str:
    """Return SQL that parses ``text`` as a territory code, or null if invalid."""
    return f"CAST(trunc({number(text)}) AS BIGINT)"


def normalize_amount(text: str) -> str:
    """Return SQL that strips dots from ``text`` and converts the decimal comma to a point."""
    return f"replace(replace({text}, '.', ''), ',', '.')"


def amount(text: str) -> str:
    """Return SQL that parses ``text`` as an amount, or null if invalid."""
    return number(normalize_amount(text))


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``text``."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def cents(value: str) -> str:
    """Return SQL that rounds a double's shortest decimal representation to two decimal places."""
    return f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(18, 2))"


def rank(partition_by: str = "ano_populacao, ano_pib") -> str:
    """Return SQL for the dense rank of ``pib_per_capita``; null values get a null rank."""
    window = f"PARTITION BY {partition_by} ORDER BY pib_per_capita DESC NULLS LAST"
    return f"CASE WHEN pib_per_capita IS NOT NULL THEN dense_rank() OVER ({window}) END"


def deduplicate_regions(condition: str) -> str:
    """Return SQL for each region's first raw record that satisfies ``condition``."""
    return f"""(
        SELECT id_regiao, sigla AS sigla_regiao, nome AS nome_regiao
        FROM (SELECT *, {code("id")} AS id_regiao FROM raw_regions)
        WHERE id_regiao IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY id_regiao ORDER BY record_id) = 1
    )"""


def deduplicate_states(condition: str) -> str:
    """Return SQL for each state's first raw record that satisfies ``condition``, untrimmed."""
    return f"""(
        SELECT id_estado, sigla, nome AS nome_estado, id_regiao, record_id
        FROM (SELECT *, {code("id")} AS id_estado, {code("regiao.id")} AS id_regiao FROM raw_states)
        WHERE id_estado IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY id_estado ORDER BY record_id) = 1
    )"""


def json_field(name: str, any_case: bool = False) -> str:
    """Return SQL that looks up a JSON value by trimmed key in a ``JSON_RECORDS`` row."""
    key = f"lower({trim('k')})" if any_case else trim("k")
    return f"json_values[list_position(list_transform(json_keys, lambda k: {key}), '{name}')]"


def json_text(value: str) -> str:
    """Return SQL that extracts a JSON string or number as text."""
    allowed_types = "('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')"
    return f"CASE WHEN json_type({value}) IN {allowed_types} THEN json_extract_string({value}, '$') END"


def explode_bundle_list(dataset: str) -> str:
    """Return SQL that explodes a bundle list into elements ``e`` with position and vintage."""
    return f"""(
        SELECT bundle_id, coalesce(metadata.ano_populacao, 2024) AS ano_populacao,
               coalesce(metadata.ano_pib, 2023) AS ano_pib,
               CAST(generate_subscripts({dataset}, 1) - 1 AS INTEGER) AS pos,
               unnest({dataset}) AS e
        FROM raw_bundles
    )"""


def parse_bundle_observations(dataset: str) -> str:
    """Return SQL for the parseable elements of each bundle's population or GDP list."""
    return f"""(
        FROM (SELECT *, {code("e.d1c")} AS codigo_estado, {amount("e.v")} AS amount
              FROM {explode_bundle_list(dataset)})
        WHERE codigo_estado IS NOT NULL AND amount IS NOT NULL
    )"""


PER_CAPITA_EXPR = "CAST(pib_mil_reais AS DOUBLE) * 1000 / nullif(populacao, 0)"

PARSED_FEEDS = f"""(
    SELECT *, {code("d1c")} AS codigo_estado, {trim("d1n")} AS nome_estado, {amount("v")} AS amount
    FROM (SELECT 'populacao' AS dataset, * FROM raw_population
          UNION ALL SELECT 'pib', * FROM raw_gdp)
)"""
OBSERVATIONS = (
    f"(FROM {PARSED_FEEDS} WHERE codigo_estado IS NOT NULL AND amount IS NOT NULL)"
)

JOINED_MEASURES = f"""(
    WITH observations AS {OBSERVATIONS}
    SELECT p.codigo_estado, p.nome_estado, p.ano AS ano_populacao, g.ano AS ano_pib,
           p.amount AS populacao, g.amount AS pib_mil_reais, {PER_CAPITA_EXPR} AS pib_per_capita,
           p.record_id AS pop_record, g.record_id AS gdp_record
    FROM observations p
    JOIN observations g ON p.codigo_estado = g.codigo_estado AND p.ano = g.ano + 1
    WHERE p.dataset = 'populacao' AND g.dataset = 'pib'
)"""

LATEST_MEASURES = rf"""(
    WITH last_records AS (
        FROM {OBSERVATIONS}
        WHERE dataset = 'pib' OR amount = trunc(amount)
        QUALIFY row_number() OVER (
            PARTITION BY dataset, ano, codigo_estado ORDER BY record_id DESC) = 1
    )
    SELECT p.codigo_estado AS id_estado, p.ano AS ano_populacao, g.ano AS ano_pib,
           CAST(p.amount AS BIGINT) AS populacao,
           CAST(regexp_replace({normalize_amount("g.v")}, '\s', '', 'g') AS DECIMAL(18, 2)) AS pib_mil_reais
    FROM last_records p
    JOIN last_records g ON p.codigo_estado = g.codigo_estado AND p.ano = g.ano + 1
    WHERE p.dataset = 'populacao' AND g.dataset = 'pib'
)"""

FILE_REGIONS = deduplicate_regions("nome IS NOT NULL")
FILE_STATES = f"""(
    SELECT * REPLACE ({trim("sigla")} AS sigla, {trim("nome_estado")} AS nome_estado)
    FROM {deduplicate_states("sigla IS NOT NULL AND nome IS NOT NULL")}
)"""
STRICT_REGIONS = deduplicate_regions("nome <> ''")
STRICT_STATES = deduplicate_states("sigla <> '' AND nome <> ''")

FACTS = f"(SELECT *, {PER_CAPITA_EXPR} AS pib_per_capita FROM stored_facts)"
RANKED_FACTS = f"(SELECT *, {rank()} AS ranking_pib_per_capita FROM {FACTS})"
COMPLETE_FACTS = f"(FROM {RANKED_FACTS} WHERE pib_per_capita IS NOT NULL)"
ANALYSIS_VIEW = f"""(
    FROM {RANKED_FACTS} f
    LEFT JOIN stored_states USING (id_estado)
    LEFT JOIN stored_regions USING (id_regiao)
)"""
INDICATORS = f"(FROM {ANALYSIS_VIEW} WHERE sigla IS NOT NULL)"
FACTS_WITH_KNOWN_LOCATION = f"(FROM {ANALYSIS_VIEW} WHERE nome_regiao IS NOT NULL)"

RESPONSES = """(
    SELECT *, coalesce(http_status < 400 AND json_valid(body), false) AS good,
           CAST(CASE WHEN good THEN body END AS JSON) AS document,
           CASE json_type(document)
               WHEN 'ARRAY' THEN json_extract(document, '$[*]')
               WHEN 'OBJECT' THEN [document]
               ELSE []
           END AS elements
    FROM api_responses
)"""
FIRST_RESPONSES = f"""(
    FROM {RESPONSES}
    QUALIFY row_number() OVER (PARTITION BY run_id, dataset ORDER BY response_id) = 1
)"""
JSON_RECORDS = f"""(
    SELECT *, json_keys(element) AS json_keys, json_extract(element, '$.*') AS json_values
    FROM (SELECT response_id, run_id, dataset, ano, fetched_at,
                 CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS pos,
                 unnest(elements) AS element
          FROM {RESPONSES})
    WHERE json_type(element) = 'OBJECT'
)"""
JSON_FEED_RECORDS = f"""(
    SELECT *, {code("d1c")} AS codigo_estado, {trim("d1n")} AS nome_estado, {amount("v")} AS amount
    FROM (SELECT *, {json_text(json_field("D1C"))} AS d1c, {json_text(json_field("D1N"))} AS d1n,
                 {json_text(json_field("V"))} AS v
          FROM {JSON_RECORDS}
          WHERE dataset IN ('populacao', 'pib'))
)"""
JSON_OBSERVATIONS = f"""(
    FROM {JSON_FEED_RECORDS} WHERE codigo_estado IS NOT NULL AND amount IS NOT NULL
)"""
JSON_LOCALITIES = f"""(
    SELECT *, {json_text(json_field("id", True))} AS id,
           {json_text(json_field("sigla", True))} AS sigla,
           {json_text(json_field("nome", True))} AS nome,
           {json_text(f"json_extract({json_field('regiao', True)}, '$.id')")} AS region
    FROM {JSON_RECORDS}
)"""
