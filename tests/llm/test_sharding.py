"""Test that rendezvous hashing distributes keys by weight and minimizes data movement."""

import zlib

import pytest

from regionlens.llm import queries
from regionlens.llm.sharding import (
    find_moved_rows,
    assign_shard,
    with_shards,
    write_shards,
)
from tests.llm import corpus
from tests.support.tables import collect_sorted_tuples


def assert_contiguous_slots(df):
    for _, slots in df.select("shard", "slot").toPandas().groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shard_documents_reports_size_checksum_shard_and_slot(spark, tmp_path):
    texts = [*corpus.EDGE_CASE_TEXTS, *map(corpus.prose, range(400))]
    result = queries.shard_documents(spark, corpus.write_corpus(tmp_path, texts))
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data))
        for doc_id, data in enumerate(encoded)
    ]
    assert collect_sorted_tuples(result, "doc_id", "size", "text_crc32") == expected
    assert all(
        row.shard < 40 and row.grown_shard in (row.shard, 40)
        for row in result.collect()
    )
    assert_contiguous_slots(result)


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_counts = (
        spark.range(40_000).groupBy(assign_shard(["id"], {3: 1, 7: 2, 8: 5})).count()
    )
    assert dict(shard_counts.collect()) == pytest.approx(
        {3: 5_000, 7: 10_000, 8: 25_000}, rel=0.04
    )


def test_resharding_only_moves_rows_to_added_or_from_removed_shards(spark):
    df = spark.range(22_000)
    moves_on_add = find_moved_rows(df, ["id"], 10, 11).groupBy("to_shard").count()
    moves_on_remove = (
        find_moved_rows(df, ["id"], 4, {0: 1, 1: 1, 3: 1}).groupBy("from_shard").count()
    )
    assert dict(moves_on_add.collect()) == pytest.approx({10: 2_000}, rel=0.1)
    assert dict(moves_on_remove.collect()) == pytest.approx({2: 5_500}, rel=0.1)


def test_hot_or_null_key_maps_to_one_shard_with_unique_slots(spark):
    skewed_df = spark.range(18_000).selectExpr(
        "array(NULL, 7, id)[id % 3] AS doc_id", "1 AS Slot"
    )
    sharded_df = with_shards(corpus.with_clashing_columns(skewed_df), ["doc_id"], 5)
    assert sharded_df.columns == [
        "doc_id",
        *corpus.CLASHING_COLUMNS,
        "tags",
        "shard",
        "slot",
    ]
    assert sharded_df.select("doc_id", "shard").distinct().count() == 6_002
    assert_contiguous_slots(sharded_df)


def test_rows_are_written_to_assigned_shards(spark, tmp_path):
    df = spark.range(100)
    write_shards(df, str(tmp_path / "out"), ["id"], 3)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(written_df) == collect_sorted_tuples(
        df, "id", assign_shard(["id"], 3)
    )


@pytest.mark.parametrize("shards", [0, {}, {1: 0}, {1: float("nan")}])
def test_assign_shard_rejects_zero_shards_and_invalid_weights(shards):
    with pytest.raises(ValueError):
        assign_shard(["id"], shards)
