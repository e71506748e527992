"""Tests that table writes are atomic and rewrite only the affected partitions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regionlens.schemas import INT, TEXT, record
from regionlens.warehouse.table import Table
from tests.support.tables import create_df, collect_sorted_tuples

SCHEMA = record(year=INT, code=INT, name=TEXT)
INITIAL_ROWS = [(2023, 1, "a"), (2024, 1, "b"), (2024, 2, "c")]


@pytest.fixture
def table(spark, tmp_path):
    create_df(spark, INITIAL_ROWS, SCHEMA).write.parquet(str(tmp_path / "old"))
    return reopen_table(spark, tmp_path).create(SCHEMA, adopt=str(tmp_path / "old"))


def reopen_table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), ["year", "code"], ["year"], serial="code"
    )


def test_read_fails_before_table_is_created(spark, tmp_path):
    assert not reopen_table(spark, tmp_path).exists()
    with pytest.raises(FileNotFoundError):
        reopen_table(spark, tmp_path).read()


def test_create_is_idempotent(table):
    assert collect_sorted_tuples(table.create(SCHEMA).read()) == INITIAL_ROWS


def test_staged_rows_are_visible_only_to_reads_started_after_commit(
    spark, table, tmp_path
):
    staged = table.merged_with(
        create_df(spark, [(2024, 2, None), (2024, 3, "d")], SCHEMA), [(2024,)]
    )
    snapshot_df = table.read()
    assert table.unused_folders() == [f"{table.folder}/data/{staged.write}"]
    table.commit(staged, {"load": 7})

    assert collect_sorted_tuples(snapshot_df) == INITIAL_ROWS
    assert collect_sorted_tuples(reopen_table(spark, tmp_path).read()) == [
        *INITIAL_ROWS[:2],
        (2024, 2, None),
        (2024, 3, "d"),
    ]
    assert reopen_table(spark, tmp_path).note("load") == 7
    assert [path.name for path in tmp_path.glob("table/data/*/year=*")] == ["year=2024"]
    assert table.unused_folders() == []


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_column = F.when(
        F.col("id") == 7, F.raise_error(F.lit("disk full"))
    ).otherwise("x")
    df = spark.range(8).select(
        F.lit(2024).alias("year"), "id", failing_column.alias("name")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(df.withColumnRenamed("id", "code"))
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_partition_can_be_truncated(spark, table):
    table.commit(table.stage(create_df(spark, [], SCHEMA)), emptied=[(2024,)])
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS[:1]


def test_replace_overwrites_all_rows_without_deleting_files(spark, table):
    table.upsert(create_df(spark, [(2025, 1, "d")], SCHEMA))
    snapshot_df = table.read()
    table.replace(create_df(spark, [(2024, 7, "e")], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(2024, 7, "e")]
    assert snapshot_df.count() == 4


def test_each_upsert_is_immediately_visible(spark, table):
    expected = {row[:2]: row for row in INITIAL_ROWS}
    for step in range(4):
        batch = [(2024, 1, f"name {9 - step}"), (2024 + step % 2, 5 + step, None)]
        affected_partitions = table.upsert(create_df(spark, batch, SCHEMA))
        expected |= {row[:2]: row for row in batch}
        assert set(affected_partitions) == {row[:1] for row in batch}
        assert collect_sorted_tuples(table.read()) == [
            expected[key] for key in sorted(expected)
        ]
    assert table.upsert(create_df(spark, [], SCHEMA)) == []
    assert len(table.unused_folders()) == 3
    assert table.highest_serial() == 8


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    rows = [(2023 + code % 2, code, "old") for code in range(200)]
    create_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "old"))
    bucketed_table = Table(
        spark, str(tmp_path / "table"), ["year", "code"], ["year"], buckets=10
    )
    bucketed_table.create(SCHEMA, adopt=str(tmp_path / "old"))

    table = reopen_table(spark, tmp_path)
    for name in ("new", "newer"):
        batch_df = create_df(
            spark, [(2024, 7, name)], "year long, code long, name string"
        )
        ((year, bucket),) = table.upsert(batch_df)
        assert collect_sorted_tuples(table.read()) == sorted(
            [*rows[:7], (2024, 7, name), *rows[8:]]
        )
    assert (
        table.read([(year, bucket)]).count() < 25
        and table.read([(year,)]).count() == 100
    )

    for retention_seconds, expected_dir_count in ((3600, 2), (0, 1)):
        table.remove_replaced(retention_seconds)
        bucket_dirs = [path.name for path in tmp_path.glob("table/data/*/*/bucket=*")]
        assert bucket_dirs == [f"bucket={bucket}"] * expected_dir_count
    assert table.read().count() == 200


def test_id_high_water_mark_is_updated_on_commit_without_rescan(
    spark, table, tmp_path, monkeypatch
):
    assert table.highest_serial() == 2
    monkeypatch.delattr(Table, "read_with_layout")
    table.commit(table.stage(create_df(spark, [(2024, 9, "d")], SCHEMA)))
    assert reopen_table(spark, tmp_path).highest_serial() == 9

    staged = table.stage(create_df(spark, [(2023, 30, "e")], SCHEMA))
    assert table.highest_serial() == 9
    table.commit(staged)
    table.commit(table.stage(create_df(spark, [], SCHEMA)), emptied=[(2023,)])
    assert table.highest_serial() == 30


def test_added_columns_are_null_in_older_files(table):
    evolved_schema = record(year=INT, code=INT, rank=INT, name=TEXT)
    table.add_missing_columns(evolved_schema)
    table.add_missing_columns(SCHEMA)
    assert table.schema == evolved_schema
    assert collect_sorted_tuples(table.read([(2023,)])) == [(2023, 1, None, "a")]


def test_read_applies_partition_pruning(spark, table, capsys):
    table.commit(table.stage(table.read()))
    table.read([(2024,)]).explain("formatted")
    filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert len(filters) == 1 and "= 2024" in filters[0]
