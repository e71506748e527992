"""Tests for the correctness and shuffle size of the nearest-peer search across tiles."""

from pathlib import Path

from regionlens.analysis.peers import find_nearest_peers
from regionlens.model.facts import with_per_capita
from tests.test_analysis import assert_nearest_peers


def get_shuffle_file_sizes(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = (
        f
        for local_dir in disk_manager.localDirsString()
        for f in Path(local_dir).glob("*/shuffle_*.data")
    )
    return {file: spark._jvm.java.io.File(str(file)).length() for file in files}


def test_peer_search_across_tiles_is_exact_with_bounded_shuffle_size(spark):
    row_count = 6_000
    facts = spark.range(row_count, numPartitions=2).selectExpr(
        "id AS id_fato",
        "id AS id_estado",
        "2024 AS ano_populacao",
        "int(id % 2) AS ano_pib",
        "bigint(exp(8 + pmod(hash(id), 8000) / 1000)) AS populacao",
        "exp(9 + pmod(hash(-id), 9000) / 1000) AS pib_mil_reais",
    )
    facts = with_per_capita(facts)
    existing_files = get_shuffle_file_sizes(spark)
    result = find_nearest_peers(facts)
    assert_nearest_peers(result, facts.toPandas())
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
    assert 0 < shuffle_bytes < 400 * row_count
