"""Tests for WARC reading and writing. All pages and archive corruption are synthetic."""

from __future__ import annotations

import gzip
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from arrival_stability.llm import queries, warc
from arrival_stability.llm.warc_records import (
    GZIP_MAGIC,
    WarcReader,
    CorruptArchiveError,
    encode_record,
)
from arrival_stability.session import create_small_df
from arrival_stability.sources.dataset import table_path
from tests.llm.corpora import make_text

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(record_id, block, level=6):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id, "WARC-Date": "2025"},
        block,
        level,
    )


def read_in_ranges(data, split_size):
    reader = WarcReader(pa.BufferReader(data), "archive")
    return [
        record.block
        for start in range(0, len(data), split_size)
        for record in reader.records(start, start + split_size)
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 10_000])
def test_reads_each_record_exactly_once_for_any_split_size(size):
    blocks = [
        make_text(num_words, num_words).encode() + GZIP_MAGIC for num_words in range(8)
    ]
    assert (
        read_in_ranges(
            b"".join(
                make_gzip_member(n, block, n % 2) for n, block in enumerate(blocks)
            ),
            size,
        )
        == blocks
    )


def test_nested_archive_in_payload_is_not_parsed_as_records():
    nested_archive = b"".join(
        make_gzip_member(n, random.Random(n).randbytes(3000)) for n in range(50)
    )
    blocks = [
        b"before",
        nested_archive,
        nested_archive[:10_000],
        b"after",
        nested_archive,
    ]
    assert (
        read_in_ranges(
            b"".join(
                make_gzip_member(n, block, level=0) for n, block in enumerate(blocks)
            ),
            20_000,
        )
        == blocks
    )


@pytest.mark.parametrize("size", [700, 1_000_000])
@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-5], lambda data: data[:5000] + b"rubbish" + data[5007:]],
)
def test_raises_on_corrupt_archive(size, damage):
    data = b"".join(
        make_gzip_member(n, random.Random(n).randbytes(900)) for n in range(12)
    )
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(damage(data), size)


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "s" * 999
    output_dir = str(tmp_path / "an archive 100%")
    rows = [
        *(
            (page_id, f"http://a/{page_id}", large_html)
            for page_id in (3, 9, 9, None, 5)
        ),
        *(
            (page_id, "http://a/\r\nWARC-Type: forged", small_html)
            for page_id in (10, 11)
        ),
        (12, None, None),
        (13, "", ""),
        (14, "http://a/ü", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (15, "http://a/long", make_text(400_000, "long")),
    ]
    pages_df = create_small_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS original", "3 AS payload"
    )
    assert sum(
        file.records for file in warc.write_warc(pages_df, output_dir).collect()
    ) == len(rows)

    records = warc.resolve_revisits(
        warc.read_warc(spark, output_dir, split_bytes=200_000)
    ).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in records) == Counter(
        (n, html or "") for n, _, html in rows
    )
    assert {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    } == {3: 9, 5: 9, None: 9}
    assert all(
        row.refers_to is None for row in records if row.record_type == "response"
    )

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert decompressed.count(large_html.encode()) == 2
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, output_dir)


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_warc(create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert warc.resolve_revisits(warc.read_warc(spark, str(tmp_path))).collect() == []


def test_query_matches_reference_sql(spark, tmp_path, small_folder):
    pages_df = spark.read.parquet(table_path(small_folder, "pages"))
    duplicates_df = pages_df.filter("page_id % 2 = 0").selectExpr(
        "page_id * 7 % 50 + 1000 AS page_id", "url", "html"
    )
    pages_df.union(duplicates_df).write.parquet(table_path(str(tmp_path), "pages"))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(
        map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())
    ) == sorted(expected)
