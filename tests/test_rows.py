"""Tests for deduplication, schema conformance, upserts, surrogate ids and constraints."""

import pytest

from regionlens.operators import constraints
from regionlens.operators.constraints import ForeignKey, MaxLength, NotNull, Unique
from regionlens.operators.rows import (
    conform_to_schema,
    keep_first,
    keep_last,
    upsert,
    with_surrogate_ids,
)
from regionlens.schemas import REGION_TABLE_SCHEMA
from tests.support.tables import create_df, collect_sorted_tuples


def test_deduplication_takes_all_columns_from_same_row(spark):
    df = create_df(
        spark,
        [(1, 2, "b"), (1, 1, None), (1, 3, "a")],
        "key int, place int, name string",
    )
    assert collect_sorted_tuples(keep_first(df, ["key"], ["place"])) == [(1, 1, None)]
    assert collect_sorted_tuples(keep_last(df, ["key"], ["place"])) == [(1, 3, "a")]


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(spark):
    df = create_df(
        spark, [("Sul", 4, 0)], "nome_regiao string, id_regiao int, other int"
    )
    conformed_df = conform_to_schema(df, REGION_TABLE_SCHEMA)
    assert conformed_df.schema.simpleString() == REGION_TABLE_SCHEMA.simpleString()
    assert collect_sorted_tuples(conformed_df) == [(4, None, "Sul")]


def test_upsert_overwrites_with_null_and_keeps_unmatched_rows(spark):
    stored_df = create_df(spark, [(1, "a"), (2, "b")], "key int, name string")
    batch_df = create_df(spark, [(2, None), (3, "c")], "key int, name string")
    assert collect_sorted_tuples(upsert(stored_df, batch_df, ["key"])) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


def test_surrogate_ids_are_preserved_or_generated_independently_of_partitioning(spark):
    stored_df = spark.range(0, 100).selectExpr("id AS key", "id * 5 AS serial")
    batch_df = spark.range(50, 5_000).selectExpr("id AS key")
    ids, repartitioned_ids = (
        dict(
            collect_sorted_tuples(
                with_surrogate_ids(
                    batch_df.repartition(num_partitions),
                    stored_df,
                    ["key"],
                    "serial",
                    900,
                )
            )
        )
        for num_partitions in (1, 7)
    )
    assert ids == repartitioned_ids
    assert all(ids[key] == key * 5 for key in range(50, 100))
    new_ids = {ids[key] for key in range(100, 5_000)}
    assert len(new_ids) == 4_900
    assert 900 < min(new_ids) and max(new_ids) < 900 + 2 * 4_900


@pytest.fixture
def rules(spark):
    return [
        Unique("unique", ["name"]),
        NotNull("required", ["key", "name"]),
        MaxLength("length", "name", 2),
        ForeignKey("parent_exists", "parent", create_df(spark, [(7,)], "parent int")),
    ]


def people(spark, *rows):
    return create_df(spark, rows, "key int, name string, parent int")


def test_violations_are_counted_per_row_and_nulls_violate_only_not_null(spark, rules):
    df = people(
        spark, (1, "a", 7), (2, "a", 8), (3, "abc", 8), (4, None, None), (5, None, None)
    )
    with pytest.raises(constraints.ConstraintViolation) as exc_info:
        constraints.enforce_constraints(df, rules)
    assert exc_info.value.violations == {
        "unique": 2,
        "required": 2,
        "length": 1,
        "parent_exists": 2,
    }
    constraints.enforce_constraints(df.filter("key = 1"), rules)


def test_rejection_reason_lists_all_violated_constraints(spark, rules):
    stored_df = people(spark, (1, "a", 7), (2, "b", 7))
    batch_df = people(
        spark, (1, "a", None), (2, "B", 7), (3, "b", 7), (4, "xyz", 8), (5, "xyz", 7)
    )
    assert collect_sorted_tuples(
        constraints.with_rejection_reason(batch_df, stored_df, "key", rules),
        "key",
        "reason",
    ) == [
        (1, None),
        (2, None),
        (3, "unique"),
        (4, "unique,length,parent_exists"),
        (5, "unique,length"),
    ]
