"""Test audit and analysis queries on small tables with hand-calculated expected results."""

import math
from datetime import datetime

from pytest import approx

from regionlens.queries import analysis, cleaning, warehouse
from tests.support.tables import collect_sorted_tuples, write_tables

FETCHED_AT = datetime(2025, 1, 1)
DIMENSION_ROWS = {
    "stored_regions": [(1, "N", "North"), (2, "S", "South")],
    "stored_states": [
        (1, "A", "First", 1),
        (2, "B", "Second", 1),
        (3, "C", "Third", None),
    ],
}


def facts(*records):
    """Build stored fact rows from (state, population year, population, GDP) tuples."""
    return [
        (fact_id, state, year, year - 1, population, gdp, None)
        for fact_id, (state, year, population, gdp) in enumerate(records)
    ]


def raw_states(*states):
    return [
        (record_id, FETCHED_AT, code, sigla, name, {"id": region})
        for record_id, (code, sigla, name, region) in enumerate(states)
    ]


def test_misread_amounts_flags_only_invalid_thousands_separators_that_inflate_values(
    spark, tmp_path
):
    misparsed = ["4210.5", "4210.125", "0.125", ".125", "-1.2345"]
    unaffected = ["4.210", "-4.210", "0.0", "7.", "1.000.000", "4.21,5", "...", None]
    records = [
        (n, 2023, FETCHED_AT, str(min(n, 1)), "", v)
        for n, v in enumerate(misparsed + unaffected)
    ]
    input_dir = write_tables(
        tmp_path, raw_gdp=[*records, (99, 2022, FETCHED_AT, "0", "", "4.000")]
    )
    result = cleaning.misread_amounts(spark, input_dir)
    assert collect_sorted_tuples(result, "record_id", "amount", "likely_amount") == [
        (0, 42105, 4210.5),
        (1, 4210125, 4210.125),
        (2, 125, 0.125),
        (3, 125, 0.125),
        (4, -12345, -1.2345),
    ]
    assert collect_sorted_tuples(
        result.filter("record_id = 0"), "usual_amount", "confirmed"
    ) == [(4000, True)]


def test_equal_final_gdp_per_capita_gives_full_convergence(spark, tmp_path):
    prior_year = [(1, 2023, 1000, 1), (2, 2023, 1000, 4), (3, 2023, 1000, 0)]
    fact_rows = facts(*prior_year, *((state, 2024, 1000, 4) for state in (1, 2, 3, 4)))
    input_dir = write_tables(tmp_path, stored_facts=fact_rows)
    (row,) = analysis.per_capita_convergence(spark, input_dir).collect()
    assert tuple(row) == approx((2024, 2023, 2, 2, -1, math.log(2), 0))


def test_growth_decomposes_into_population_and_per_capita_effects(spark, tmp_path):
    region_records = [
        (1, 2023, 10, 100),
        (1, 2024, 20, 400),
        (2, 2023, 5, 50),
        (2, 2024, 5, 60),
    ]
    fact_rows = facts(*region_records, (3, 2023, 1, 1), (3, 2024, 9, 9))
    input_dir = write_tables(tmp_path, stored_facts=fact_rows, **DIMENSION_ROWS)
    result = analysis.regional_growth_sources(spark, input_dir)
    assert collect_sorted_tuples(result) == [(2024, 2023, 1, 2, 310, 150, 160)]


def test_region_move_preview_excludes_rejected_states(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        **DIMENSION_ROWS,
        stored_facts=facts(
            (1, 2023, 10, 1), (1, 2024, 20, None), (2, 2024, 5, 6), (3, 2024, 7, 8)
        ),
        raw_states=raw_states(
            ("1", "A", "x", "2"), ("2", "B", "x", "9"), ("3", "C", "x", "1")
        ),
    )
    assert collect_sorted_tuples(warehouse.preview_region_moves(spark, input_dir)) == [
        (2023, 2022, 1, 2, 1, 10, 1),
        (2024, 2023, None, 1, 1, 7, 8),
        (2024, 2023, 1, 2, 1, 20, 0),
    ]


def test_rejected_states_list_all_violated_constraints(spark, tmp_path):
    records = raw_states(
        ("1", "A", "Renamed", "2"),
        ("4", "B", "x" * 151, "9"),
        ("5", "NINE-LONG", "x" * 150, None),
        ("6", "B ", "Padded", "unreadable"),
        ("7", "", "Unusable", "9"),
    )
    input_dir = write_tables(tmp_path, raw_states=records, **DIMENSION_ROWS)
    assert collect_sorted_tuples(
        warehouse.rejected_states(spark, input_dir), "id_estado", "reason"
    ) == [
        (4, "state_sigla_unique,state_name_length,state_region_exists"),
        (5, "state_sigla_length"),
    ]


def test_concentration_threshold_is_inclusive_and_ties_break_by_lowest_id(
    spark, tmp_path
):
    fact_rows = facts((2, 2024, 50, -1), (1, 2024, 50, 8))
    input_dir = write_tables(tmp_path, stored_facts=fact_rows, **DIMENSION_ROWS)
    assert [
        row[3:]
        for row in collect_sorted_tuples(
            analysis.regional_concentration(spark, input_dir)
        )
    ] == [
        ("pib", 1, 1, "A", 100, 1, 8, None),
        ("populacao", 2, 1, "A", 50, 1, 50, 50),
    ]
