"""Synthetic example dataset with eight states in four regions.

The states form four well-separated pairs, and two tie on GDP per capita. A fifth region is empty.
"""

import json
from datetime import datetime
from typing import NamedTuple

FETCHED_AT = datetime(2025, 1, 2, 3, 4, 5, 678)


class State(NamedTuple):
    code: int
    sigla: str
    name: str
    region: int
    population: int
    gdp: int
    ratio: int
    rank: int
    cluster: int


REGIONS = [
    (1, "N", "Norte"),
    (2, "L", "Leste"),
    (3, "O", "Oeste"),
    (4, "S", "Sul"),
    (5, "C", "Centro"),
]
STATES = [
    State(42, "SA", "Serra Alta", 4, 4_000_000, 448_000_000, 112_000, 1, 3),
    State(41, "PV", "Porto Velho do Sul", 4, 3_750_000, 412_500_000, 110_000, 2, 3),
    State(33, "RC", "Rio Claro", 3, 40_000_000, 2_400_000_000, 60_000, 3, 2),
    State(35, "SJ", "São João", 3, 41_000_000, 2_460_000_000, 60_000, 3, 2),
    State(29, "BF", "Baía Funda", 2, 15_000_000, 390_000_000, 26_000, 4, 1),
    State(23, "CB", "Cabo Branco", 2, 14_000_000, 350_000_000, 25_000, 5, 1),
    State(12, "AL", "Águas Lindas", 1, 1_250_000, 26_250_000, 21_000, 6, 0),
    State(11, "MG", "Mata Grande", 1, 1_000_000, 20_000_000, 20_000, 7, 0),
]


def make_payloads():
    """Build a mock API payload for each dataset, as Python objects."""

    def make_observations(measure):
        records = [
            {
                "D1C": str(s.code),
                "D1N": s.name,
                "V": f"{getattr(s, measure):,}".replace(",", "."),
            }
            for s in STATES
        ]
        return [{"D1C": "Código", "D1N": "Nome", "V": "Valor"}, *records]

    return {
        "populacao": make_observations("population"),
        "pib": make_observations("gdp"),
        "estados": [
            {"id": s.code, "sigla": s.sigla, "nome": s.name, "regiao": {"id": s.region}}
            for s in STATES
        ],
        "regioes": [
            {"id": code, "sigla": sigla, "nome": name} for code, sigla, name in REGIONS
        ],
    }


def make():
    """Build rows for the raw tables and one recorded extract run, leaving the warehouse empty."""
    payloads = make_payloads()
    years = {"populacao": 2024, "pib": 2023}

    def make_feed_rows(dataset):
        records = enumerate(payloads[dataset])
        return [
            (index, years[dataset], FETCHED_AT, *record.values())
            for index, record in records
        ]

    return {
        "raw_population": make_feed_rows("populacao"),
        "raw_gdp": make_feed_rows("pib"),
        "raw_states": [
            (s.code, FETCHED_AT, str(s.code), s.sigla, s.name, {"id": str(s.region)})
            for s in STATES
        ],
        "raw_regions": [
            (code, FETCHED_AT, str(code), sigla, name) for code, sigla, name in REGIONS
        ],
        "extract_runs": [(1, FETCHED_AT, 2024, 2023)],
        "api_responses": [
            (
                index,
                1,
                dataset,
                years.get(dataset),
                dataset,
                200,
                FETCHED_AT,
                json.dumps(payload),
            )
            for index, (dataset, payload) in enumerate(payloads.items())
        ],
    }
