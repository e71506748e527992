"""Small edge-case tables. All values are synthetic, and many are intentionally corrupted.

Besides nulls, duplicates and malformed text, the data is skewed: one state has a third of each feed
and one region has a third of the states. Some vintages have a single fact, only identical facts or
no complete facts.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

STATE_CODES = [0, -3, *range(10, 50), 700_000_000_001]
REGION_CODES = [0, 1, 2, 3, 4, 5]
STORED_REGIONS = [
    (0, None, "Shared"),
    (1, "", " Um "),
    (2, "D", "Dois"),
    (3, "D", "dois"),
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "...",
    "-",
    "X",
    "NaN",
    "inf",
    "8d",
    "1_000",
    "7 500",
    "1e13",
    "0x1F",
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0",
    "-1.500,5",
    "2,005",
    "4210.5",
    ",5",
    "7,",
    "+2E+03",
    "\t12\n",
    "1,2,3",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\N{NO-BREAK SPACE}Padded\N{EM SPACE}\t",
    'Comma, "quote" and \\',
    "Two\r\nlines",
    "#hash",
    "E\N{COMBINING ACUTE ACCENT}",
    "\N{EARTH GLOBE AMERICAS}" * 8,
    "x" * 151,
    "Shared",
    "shared",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<h1>Erro</h1>",
    "null",
    "7",
    '"[]"',
    "[]",
    "{}",
    "[1, null, []]",
    "[] []",
]
PATHS = {
    "populacao": "/values/t/6579/n3/all/v/9324/p/{}?formato=json",
    "pib": "/values/t/5938/n3/all/v/37/p/{}?formato=json",
    "estados": "/estados",
    "regioes": "/regioes",
}


def make_tables(seed=7):
    """Generate rows for all ten tables, keyed by table name."""
    generator = _TableGenerator(seed)
    runs = [
        (run_id, generator.time(), *generator.choice([(2024, 2023), (2023, 2021)]))
        for run_id in range(24)
    ]
    return {
        "raw_population": generator.landed(
            400, generator.observation, [2022, 2023, 2024, 2024]
        ),
        "raw_gdp": generator.landed(
            300, generator.observation, [2019, 2022, 2023, 2023]
        ),
        "raw_states": generator.landed(120, generator.state),
        "raw_regions": generator.landed(20, generator.region),
        "extract_runs": runs[1:],
        "api_responses": generator.responses(runs),
        "raw_bundles": [generator.bundle(bundle_id) for bundle_id in range(30)],
        "stored_regions": STORED_REGIONS,
        "stored_states": [
            generator.stored_state(code) for code in STATE_CODES[:-8] + STATE_CODES[-1:]
        ],
        "stored_facts": generator.stored_facts(),
    }


class _TableGenerator(random.Random):
    def mostly(self, default, alternatives, chance=0.15):
        return self.choice(alternatives) if self.random() < chance else default

    def time(self):
        return datetime(2025, 1, 30) + timedelta(
            hours=9 * self.randrange(12), microseconds=999_999
        )

    def code(self, codes):
        code = self.mostly(self.choice(codes), codes[2:3], chance=1 / 3)
        return self.mostly(
            self.choice(["{}", " {}\n", "{}.9", "{}e0"]).format(code), INVALID_NUMBERS
        )

    def observation(self):
        amount = f"{self.randrange(1, 40) * 25_000:,}".replace(",", ".")
        return {
            "d1c": self.code(STATE_CODES),
            "d1n": self.mostly("Lugar", EDGE_CASE_TEXTS),
            "v": self.mostly(amount, EDGE_CASE_AMOUNTS + INVALID_NUMBERS, chance=0.25),
        }

    def region(self, codes=REGION_CODES):
        return {
            "id": self.code(codes),
            "sigla": self.mostly(
                f"S{self.randrange(200)}", EDGE_CASE_TEXTS, chance=0.3
            ),
            "nome": self.mostly(
                f"Lugar {self.randrange(200)}", EDGE_CASE_TEXTS, chance=0.3
            ),
        }

    def state(self):
        region = self.mostly({"id": self.code([*REGION_CODES, 99])}, [None])
        return {**self.region(STATE_CODES), "regiao": region}

    def landed(self, count, make_record, years=None):
        rows = [
            {"record_id": 5 * index, "fetched_at": self.time(), **make_record()}
            | ({"ano": self.choice(years)} if years else {})
            for index in range(count)
        ]
        rows += self.choices(rows, k=count // 10)
        self.shuffle(rows)
        return rows

    def records(self, dataset):
        make_record = {"estados": self.state, "regioes": self.region}.get(
            dataset, self.observation
        )
        return [
            self.mostly(make_record(), [None], 0.05)
            for _ in range(self.choice([2, 9, 40]))
        ]

    def bundle(self, bundle_id):
        years = {
            "ano_populacao": self.choice([None, 2023]),
            "ano_pib": self.choice([None, 2023]),
        }
        payloads = {
            dataset: self.mostly(self.records(dataset), [None, []], 0.1)
            for dataset in PATHS
        }
        return {
            "bundle_id": bundle_id,
            **payloads,
            "metadata": self.mostly(years, [None]),
        }

    def as_json(self, record, dataset):
        """Simulate an API record with inconsistent key names and value types."""
        if record is None:
            return self.choice([None, 7, "text", [{"V": "1"}]])
        api_record = {"extra": 1}
        for name, value in record.items():
            key = name.upper() if dataset in ("populacao", "pib") else name
            key = self.mostly(key, [f" {key}\t", key.swapcase(), f"{key}_old"], 0.1)
            api_record[key] = self.mostly(
                value, [12, 4210.5, True, {"id": 1}, [12], '{"id": 1}'], 0.1
            )
        return api_record

    def body(self, dataset):
        records = [self.as_json(record, dataset) for record in self.records(dataset)]
        json_options = {
            "indent": self.choice([None, 2]),
            "ensure_ascii": self.random() < 0.5,
        }
        text = json.dumps(self.mostly(records, records[:1], 0.05), **json_options)
        return self.mostly(
            text, [*EDGE_CASE_BODIES, text[:-1], f"{text} x", f"\n {text}\r\n"], 0.12
        )

    def responses(self, runs):
        rows = []
        for run_id, _, population_year, gdp_year in runs:
            for dataset, path in PATHS.items():
                year = {"populacao": population_year, "pib": gdp_year}.get(dataset)
                url = "https://stats.example" + path.format(year)
                for _ in range(self.mostly(1, [0, 2, 2, 3])):
                    status = self.mostly(200, [None, 304, 400, 503], 0.08)
                    request = (
                        run_id,
                        self.mostly(dataset, ["outro"], 0.02),
                        self.mostly(year, [None]),
                    )
                    rows.append(
                        (*request, url, status, self.time(), self.body(dataset))
                    )
        self.shuffle(rows)
        return [(response_id, *row) for response_id, row in enumerate(rows)]

    def stored_state(self, code):
        region = self.mostly(self.choice([*REGION_CODES, None]), [2], chance=1 / 3)
        return (
            code,
            f"S{code}",
            self.mostly(f"Estado {code}", EDGE_CASE_TEXTS[1:], 0.4),
            region,
        )

    def stored_facts(self):
        def make_measures():
            population = self.mostly(
                self.randrange(1, 60) * 250_000, [None, 0, -500_000, 7]
            )
            gdp = Decimal(self.randrange(1, 10**10)) / 100
            return population, self.mostly(
                gdp, [None, 0, -25_000_000, 4_500, 25_000_000], 0.3
            )

        large_vintages = [(2022, 2021), (2023, 2022), (2024, 2023)]
        facts = [
            (code, *years, *make_measures())
            for years in large_vintages
            for code in self.sample(STATE_CODES, 36)
        ]
        facts += [(10, 2020, 2019, 1_000, 50), (11, 2020, 2019, 0, 50)]
        facts += [(code, 2020, 2018, 3_000, 70) for code in range(10, 15)]
        facts += [(code, 2019, 2018, 100, code % 3) for code in range(10, 17)]
        facts += [(12, 2024, 2020, None, None)]
        load_times = [
            None,
            datetime(2023, 1, 1, 1, 1, 1, 1),
            datetime(2024, 10, 14, 23, 59, 59),
        ]
        return [
            (
                3 * index - 5,
                *fact,
                self.choice(load_times) if index % 50 else datetime(2024, 10, 15),
            )
            for index, fact in enumerate(facts)
        ]
