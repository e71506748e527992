"""Test that corpus queries match DuckDB and return no rows for empty tables."""

import duckdb
import pyarrow as pa
import pytest

from regionlens.llm import queries, queries_sql
from regionlens.llm.__main__ import QUERIES, main
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, prose, write_corpus
from tests.support.tables import assert_same_table

REFERENCE_SQL = {
    queries.near_copies: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_copies: queries_sql.EXACT_DEDUP_DECISIONS,
    queries.archive_pages: queries_sql.ARCHIVED_PAGES,
    queries.licence_labels: queries_sql.BASE_LICENCE_POSITIONS,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    base_text = prose(1, 200)
    licence_notices = [
        "CC BY-NC cc by nc",
        "under the",
        "MIT License",
        "é under_the MIT license;",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1] * 2,
        base_text,
        base_text.replace(" ", "\n\n"),
        *licence_notices,
    ]
    texts += [apply_random_edits(base_text, seed, seed) for seed in range(8)]
    pages = [None, "", *["é" * 500, "a" * 999] * 3, "\r\n\r\nWARC/1.1\r\n"]
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts, pages=pages)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, folder, query):
    folder = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = pa.table(connection.sql(REFERENCE_SQL[query]))
    assert_same_table(
        query(spark, folder).toArrow().select(expected.column_names), expected
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_result_to_parquet(spark, tmp_path):
    main(
        [
            "shard_documents",
            write_corpus(tmp_path, EDGE_CASE_TEXTS),
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(EDGE_CASE_TEXTS)
