"""Test that salted joins and lookups return the same results as standard joins."""

import pytest
from pyspark.sql import functions as F

from regionlens.operators import joins
from regionlens.operators.joins import LookupTable, salted_join, with_group_totals
from regionlens.runtime.session import session_settings
from tests.support.tables import assert_same_table, collect_sorted_tuples

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def left(spark):
    """Return data skewed on key 1 (a third of the rows, all duplicates) and key 3 (unmatched)."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 = 1 THEN 3 WHEN id % 50 > 0 THEN id END"
    ids_df = spark.range(120_000, numPartitions=16)
    return ids_df.selectExpr(f"{key_expr} AS key", "if(key = 1, 0, id) a")


@pytest.fixture(scope="module")
def right(spark):
    """Return data skewed on key 2 (half of the rows), with two rows for key 1."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 2 WHEN id = 3 THEN 1 WHEN id % 99 > 0 THEN id END"
    )
    return spark.range(40_000, numPartitions=4).selectExpr(
        f"{key_expr} AS key", "id AS b"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(left, right, how):
    salted_df = salted_join(left, right, ["key"], how)
    assert_same_table(salted_df.toArrow(), left.join(right, "key", how).toArrow())


def test_salted_join_handles_key_skewed_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    left_df, right_df = (
        spark.range(1_500).selectExpr("id div 1400 AS key", f"id AS {name}")
        for name in "ab"
    )
    checksum = [F.count("*"), F.bit_xor(F.xxhash64("a", "b"))]
    assert collect_sorted_tuples(
        salted_join(left_df, right_df, ["key"]), *checksum
    ) == collect_sorted_tuples(left_df.join(right_df, "key"), *checksum)


def test_salted_join_spreads_skewed_keys_across_partitions(spark, left, right):
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(left, right, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        partitions_per_key = dict(
            collect_sorted_tuples(
                joined_df.groupBy("key").agg(F.count_distinct("task"))
            )
        )
    assert min(partitions_per_key[1], partitions_per_key[2]) > 2


def test_salted_join_rejects_full_outer_join(left, right):
    with pytest.raises(ValueError, match="full"):
        salted_join(left, right, ["key"], "full")


def test_lookup_is_broadcast_only_within_size_limit(spark, capsys, monkeypatch):
    df = spark.range(1_000).withColumn("key", F.col("id") % 100)
    lookup = LookupTable.of(df.groupBy("key").count(), ["key"])
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        broadcast_df = lookup.attach(df)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
        shuffled_df = lookup.attach(df)
        for joined_df, expect_broadcast in ((broadcast_df, True), (shuffled_df, False)):
            joined_df.explain()
            assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
        assert collect_sorted_tuples(broadcast_df) == collect_sorted_tuples(shuffled_df)


def test_empty_grouping_adds_global_total_to_every_row(spark):
    result = with_group_totals(spark.range(3), [], all=F.sum("id"))
    assert collect_sorted_tuples(result) == [(0, 3), (1, 3), (2, 3)]
