"""Test WARC round trips and the recovery of intact records from corrupt files.

All pages are synthetic, and the corruption is intentional.
"""

import gzip
import io
import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st

from regionlens.llm import warc
from regionlens.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    compress_gzip_member,
    recover_records,
)
from tests.llm import corpus
from tests.support.tables import create_df, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [corpus.prose(seed, 30 * seed).encode() for seed in range(6)]
UNCOMPRESSED_RECORDS = [
    format_record({"WARC-Type": "resource"}, block) for block in BLOCKS
]
GZIPPED_RECORDS = [compress_gzip_member(record, 6) for record in UNCOMPRESSED_RECORDS]


def recover_blocks_and_gaps(data, **limits):
    """Return recovered blocks and corrupt ranges, asserting that every byte is accounted for."""
    entries = list(recover_records(io.BytesIO(data), **limits))
    spans = dict.fromkeys(
        (entry.offset, entry.offset + entry.length) for entry in entries
    )
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(data),
    ]
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, CorruptRange)]


@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIPPED_RECORDS]),
    st.integers(0, 5),
    st.floats(0.01, 0.9),
    st.binary(max_size=9),
)
def test_truncated_record_does_not_affect_other_records(
    records, index, keep_fraction, noise
):
    prefix = records[index][: int(keep_fraction * len(records[index])) + 1]
    corrupt_record = prefix + noise.replace(b"\r", b"") + b"?"
    blocks, corrupt_ranges = recover_blocks_and_gaps(
        b"".join([*records[:index], corrupt_record, *records[index + 1 :]])
    )
    assert blocks == BLOCKS[:index] + BLOCKS[index + 1 :]
    assert [span[:2] for span in corrupt_ranges] == [
        (sum(map(len, records[:index])), len(corrupt_record))
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (
            UNCOMPRESSED_RECORDS[1][:-9] + b"#" + UNCOMPRESSED_RECORDS[1][-8:],
            "wrong block digest",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: 1"),
            "wrong content length",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: 999999"),
            "truncated record",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: -"),
            "no content length",
        ),
        (
            GZIPPED_RECORDS[1][:-8] + b"\0\0\0\0" + GZIPPED_RECORDS[1][-4:],
            "corrupt gzip member",
        ),
        (b"\0" * 16_380, "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_failure_reason(damaged, reason):
    blocks, corrupt_ranges = recover_blocks_and_gaps(
        GZIPPED_RECORDS[0] + damaged + UNCOMPRESSED_RECORDS[5] + GZIPPED_RECORDS[3]
    )
    assert blocks == [BLOCKS[0], BLOCKS[5], BLOCKS[3]]
    assert corrupt_ranges == [
        CorruptRange(len(GZIPPED_RECORDS[0]), len(damaged), reason)
    ]


def test_reads_multi_record_gzip_member_up_to_size_limit():
    member = gzip.compress(b"".join(UNCOMPRESSED_RECORDS))
    assert recover_blocks_and_gaps(member) == (BLOCKS, [])
    assert recover_blocks_and_gaps(member, max_record_bytes=99) == (
        [],
        [CorruptRange(0, len(member), "record too large")],
    )


def test_pages_round_trip_through_standard_gzip_files(spark, tmp_path):
    large_html, huge_html = "é" * 600, "z" * 2**24
    rows = [
        (1, "a b\r\nX: y", large_html),
        (2, None, large_html),
        (2, None, large_html),
        (None, "u", large_html),
    ]
    rows += [
        (3, "ü", None),
        (4, "v", huge_html),
        *((5, "w", text) for text in corpus.EDGE_CASE_TEXTS[1:]),
    ]
    archive_dir = tmp_path / "with space é"
    warc.write_archives(
        corpus.with_clashing_columns(create_df(spark, rows, PAGE_SCHEMA)),
        str(archive_dir),
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)

    records = warc.read_archives(spark, str(archive_dir)).collect()
    responses = [row for row in records if row.record_type == "response"]
    revisits = [row for row in records if row.record_type == "revisit"]
    expected_payloads = [
        (html or "").encode() for page_id, _, html in rows if page_id not in (1, None)
    ]
    assert sorted(row.payload for row in responses) == sorted(expected_payloads)
    assert {row.url for row in revisits} == {"a%20b%0D%0AX:%20y", "u"}
    assert {(row.payload_bytes, row.payload) for row in revisits} == {(1200, None)}
    original_ids = {
        row.headers["warc-record-id"] for row in responses if row.url == "about:blank"
    }
    assert {row.headers["warc-refers-to"] for row in revisits} == original_ids


def test_read_archives_returns_rows_for_records_and_corrupt_ranges(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.warc").write_bytes(b"junk".join(UNCOMPRESSED_RECORDS))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(GZIPPED_RECORDS)[:-3])
    df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(df.filter("damage IS NULL"), "payload") == sorted(
        zip(BLOCKS + BLOCKS[:-1])
    )
    assert collect_sorted_tuples(
        df.filter("damage IS NOT NULL"), "length", "damage"
    ) == [
        *itertools.repeat((4, "no version line"), 5),
        (len(GZIPPED_RECORDS[-1]) - 3, "truncated gzip member"),
    ]
