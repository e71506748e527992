"""Test column expressions. All malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regionlens.functions import measures, parsing
from regionlens.functions.labels import json_file_name, profile_name
from regionlens.functions.times import iso_time
from regionlens.runtime.session import session_settings
from tests.support.tables import create_df


def apply(spark, func, values, data_type="string"):
    df = create_df(spark, list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[0] for row in df.orderBy("place").select(func(F.col("value"))).collect()
    ]


def assert_cases(spark, func, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, func, cases, data_type))) == cases


def test_number_parsing_is_independent_of_ansi_mode(spark):
    valid_cases = {
        "7": 7,
        "7.": 7,
        ".5": 0.5,
        "-2e3": -2000,
        "+2E+03": 2000,
        " \t12\r\n": 12,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "8d",
        "1_000",
        "7 500",
        "1e13",
        "-1e400",
        "0x1F",
    ]
    invalid_inputs += ["\N{ARABIC-INDIC DIGIT SEVEN}", "7\N{NO-BREAK SPACE}"]
    for ansi in ("true", "false"):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert_cases(
                spark, parsing.number, valid_cases | dict.fromkeys(invalid_inputs)
            )


def test_codes_are_truncated_toward_zero(spark):
    cases = {
        "064": 64,
        "64.9": 64,
        "-64.9": -64,
        "0.9": 0,
        "9999999999999": 10**13 - 1,
        "x": None,
    }
    assert_cases(spark, parsing.code, cases)


def test_amount_treats_every_dot_as_thousands_separator(spark):
    cases = {
        "4.210,75": 4210.75,
        "4210.5": 42105,
        "-1.500,5": -1500.5,
        "1,2,3": None,
        "...": None,
    }
    assert_cases(spark, parsing.amount, cases)


def test_amount_separators_are_configurable(spark):
    assert_cases(
        spark, lambda text: parsing.amount(text, ",", "."), {"4,210.75": 4210.75}
    )


def test_amount_in_cents_uses_exact_decimal_rounding(spark):
    cases = {
        "1,005": Decimal("1.01"),
        "-1,005": Decimal("-1.01"),
        "1,00499999999999999999": Decimal("1.00"),
        " 25e-3\n": Decimal("0.03"),
        "7,": Decimal("7.00"),
        "0e99": Decimal("0.00"),
        "X": None,
    }
    assert_cases(spark, parsing.amount_in_cents, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(parsing.WHITE_SPACE + "aé\N{ZERO WIDTH SPACE}", max_size=8), min_size=40
    )
)
def test_trimming_matches_python_strip(spark, texts):
    assert apply(spark, parsing.trimmed, texts) == [text.strip() for text in texts]


def test_rounding_matches_numpy(spark):
    values = np.arange(-400, 400) / 20
    rounded = apply(
        spark,
        lambda value: measures.round_half_even(value, 1),
        values.tolist(),
        "double",
    )
    assert rounded == np.around(values, 1).tolist()


def test_per_capita_avoids_overflow_and_division_by_zero(spark):
    cases = {40_000_000: 50_000, 0: None, None: None}
    assert_cases(
        spark,
        lambda population: measures.per_capita(F.lit(2_000_000_000), population),
        cases,
        "int",
    )


def test_non_finite_and_non_numeric_values_become_null(spark):
    assert_cases(
        spark,
        measures.finite,
        {"1.5": 1.5, "NaN": None, "-Infinity": None, "text": None},
    )


def test_profile_names_are_one_based(spark):
    cases = {0: "perfil_1_por_pib_per_capita", -1: "sem_cluster", None: "sem_cluster"}
    assert_cases(spark, profile_name, cases, "int")


def test_formatting_preserves_timestamp_in_session_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 5, 999_999)

    def build_file_name(timestamp):
        return json_file_name(F.lit("pib"), F.lit(None), time=timestamp)

    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_cases(
            spark,
            build_file_name,
            {dst_gap_time: "pib_20250309_023005.json"},
            "timestamp_ntz",
        )
        assert_cases(
            spark,
            iso_time,
            {dst_gap_time: "2025-03-09T02:30:05.999999"},
            "timestamp_ntz",
        )
