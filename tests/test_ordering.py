"""Tests that sliced operators match native window functions and split large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regionlens.operators import ordering, slicing
from regionlens.operators.slicing import Descending
from regionlens.runtime.session import session_settings
from tests.support.tables import assert_same_table, collect_sorted_tuples

ROW_COUNT = 24_000
GROUPINGS = [[], ["large"], ["small"], ["large", "small"]]


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: a third of the rows tie on value; each group column has a hot key and nulls."""
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 7) END AS large",
        "CASE WHEN id % 5 < 2 THEN -1 WHEN id % 101 > 0 THEN id % 3001 END AS small",
        "CASE WHEN id % 3 = 0 THEN 0.5D WHEN id % 11 > 0 THEN hash(id) % 900 / 7 END AS value",
        "if(id % 13 = 0, NULL, concat('é', hash(id) % 50)) AS text",
        "timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, hash(id) % 5000 / 1e6) AS time",
    )


def assert_same_df(actual, expected):
    assert_same_table(actual.toArrow(), expected.toArrow())


def largest_share(df, column):
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(column)
    )
    return max(row.rows for row in partition_sizes.collect()) / ROW_COUNT


@pytest.mark.parametrize("group", GROUPINGS, ids=str)
def test_dense_rank(rows, group):
    expected_rank = F.dense_rank().over(
        Window.partitionBy(group).orderBy(F.desc_nulls_last("value"))
    )
    assert_same_df(
        ordering.with_dense_rank(rows, "rank", Descending("value"), group),
        rows.withColumn(
            "rank", F.when(F.isnotnull("value"), expected_rank.cast("long"))
        ),
    )


@pytest.mark.parametrize("group", GROUPINGS, ids=str)
def test_average_rank(rows, group):
    min_rank = F.rank().over(
        Window.partitionBy(group).orderBy(F.asc_nulls_last("value"))
    )
    tie_count = F.count("*").over(Window.partitionBy(*group, "value"))
    assert_same_df(
        ordering.with_average_rank(rows, "rank", "value", group),
        rows.withColumn("rank", min_rank + (tie_count - 1) / 2),
    )


@pytest.mark.parametrize("group", GROUPINGS, ids=str)
def test_row_number_with_mixed_sort_keys(rows, group):
    sort_keys = [F.asc_nulls_last("text"), F.desc_nulls_last("value"), "id"]
    expected_row_number = F.row_number().over(
        Window.partitionBy(group).orderBy(*sort_keys)
    )
    assert_same_df(
        ordering.with_row_number(rows, ["text", Descending("value"), "id"], group),
        rows.withColumn("sort_pos", expected_row_number.cast("long")),
    )


def test_running_total_skips_nulls(rows):
    expected_total = F.sum("small").over(
        Window.partitionBy("large").orderBy("time", "id")
    )
    assert_same_df(
        ordering.with_running_total(
            rows, "total", F.col("small"), ["time", "id"], ["large"]
        ),
        rows.withColumn("total", F.zeroifnull(expected_total)),
    )


@pytest.mark.parametrize("group", GROUPINGS[:3], ids=str)
def test_neighbours_match_lag_and_lead(rows, group):
    window = Window.partitionBy(group).orderBy("time", "id")
    result = ordering.with_neighbours(rows, ["id", "value"], ["time", "id"], group)
    added_columns = ["position", "group_size", "previous.value", "following.id"]
    assert collect_sorted_tuples(result, "id", *added_columns) == collect_sorted_tuples(
        rows,
        "id",
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy(group)),
        F.lag("value").over(window),
        F.lead("id").over(window),
    )


def test_dense_rank_with_hundreds_of_slices(spark, rows, monkeypatch):
    monkeypatch.setattr(slicing, "MIN_SLICE_ROWS", 10)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        ranked_df = ordering.with_dense_rank(rows.dropna(), "rank", "value", ["large"])
    expected_rank = F.dense_rank().over(Window.partitionBy("large").orderBy("value"))
    assert_same_df(
        ranked_df, rows.dropna().withColumn("rank", expected_rank.cast("long"))
    )


def test_skewed_groups_and_ties_are_split_across_partitions(rows):
    assert largest_share(ordering.with_dense_rank(rows, "rank", "value"), "rank") < 0.25
    assert (
        largest_share(ordering.with_row_number(rows, ["id"], ["large"]), "sort_pos")
        < 0.25
    )


def test_row_number_output_is_sorted(rows):
    row_numbers = (
        ordering.with_row_number(rows, ["value", "id"]).select("sort_pos").collect()
    )
    assert [row.sort_pos for row in row_numbers] == list(range(1, ROW_COUNT + 1))


@pytest.mark.parametrize("size", [0, 1, 5])
def test_dense_rank_on_empty_and_small_inputs(spark, size):
    ranked_df = ordering.with_dense_rank(spark.range(size), "rank", Descending("id"))
    assert collect_sorted_tuples(ranked_df) == [
        (row_id, size - row_id) for row_id in range(size)
    ]


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_n_per_group(rows, limit):
    expected_row_number = F.row_number().over(
        Window.partitionBy("large").orderBy(F.desc("value"), "id")
    )
    assert_same_df(
        ordering.get_top_n_per_group(
            rows, limit, [Descending("value"), "id"], ["large"]
        ),
        rows.withColumn("sort_pos", expected_row_number.cast("long")).filter(
            F.col("sort_pos") <= limit
        ),
    )
