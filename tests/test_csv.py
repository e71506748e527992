"""Test that CSV tables round-trip losslessly with Spark and other readers."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from regionlens.runtime.session import session_settings
from regionlens.sources.csv_tables import read_csv, read_numbered_csv, write_csv
from tests.support.odd_tables import EDGE_CASE_TEXTS
from tests.support.tables import read_csv_rows, create_df, collect_sorted_tuples

# Synthetic edge-case strings.
TEXTS = [
    *filter(None, EDGE_CASE_TEXTS),
    '"',
    '""',
    "\\",
    '\\"',
    "\r",
    "a\n",
    "\\N",
    "null",
    "text",
]


def test_strings_round_trip(spark, tmp_path):
    df = create_df(
        spark,
        [(text, text) for text in TEXTS] + [(None, None)],
        "text string, b string",
    )
    write_csv(df, str(tmp_path))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_tuples(df)
    assert sorted(row["b"] for row in read_csv_rows(tmp_path)) == sorted([*TEXTS, ""])


def test_numbers_and_timestamps_round_trip_without_precision_loss(spark, tmp_path):
    amount = Decimal("-9999999999999999.99")
    timestamp = datetime(2025, 1, 1, 0, 0, 0, 1)
    values = (0.1 + 0.2, 2**63 - 1, amount, timestamp)
    df = create_df(
        spark, [values], "a double, b bigint, c decimal(18,2), d timestamp_ntz"
    )
    write_csv(df, str(tmp_path))
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path), df.schema)) == [values]


def test_row_numbers_follow_file_name_order(spark, tmp_path):
    df = spark.range(5_000).select(
        (5_000 - F.col("id")).alias("n"), F.lit("a\nb").alias("text")
    )
    write_csv(spark.range(9), str(tmp_path))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_csv(df, str(tmp_path), order=["n"])
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert [int(row["n"]) for row in read_csv_rows(tmp_path)] == list(range(1, 5_001))
    numbered_df = read_numbered_csv(spark, str(tmp_path), df.schema)
    assert collect_sorted_tuples(numbered_df, "sort_pos", "n") == [
        (n, n) for n in range(1, 5_001)
    ]
    # With fewer cores (e.g. after executor loss), the scan packs files into different partitions.
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "2"}):
        assert collect_sorted_tuples(numbered_df, "sort_pos", "n") == [
            (n, n) for n in range(1, 5_001)
        ]
