from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from arrival_stability.llm import queries, sharding
from arrival_stability.sources.dataset import read_table
from tests.llm.corpora import make_documents_df, make_edge_case_documents, make_text

# A third of the rows are duplicates of the same text.
CORPUS = [
    (n, make_text(40, "copy") if n % 3 == 0 else make_text(10 + n % 70, n))
    for n in range(3000)
]


def compute_shard_sizes(slot_sizes, slot_map):
    return [
        sum(size for size, owner in zip(slot_sizes, slot_map.owners) if owner == n)
        for n in range(slot_map.shards)
    ]


def test_rebalance_versions_slot_maps_and_moves_rows_only_to_new_shard(spark, tmp_path):
    docs_df = make_documents_df(spark, CORPUS)
    map_dir = str(tmp_path)
    assert sharding.load_slot_map(spark, map_dir) is None
    initial_map, unchanged_map, expanded_map = (
        sharding.rebalance(docs_df, map_dir, num_shards) for num_shards in (8, 8, 9)
    )
    assert [initial_map.version, unchanged_map.version, expanded_map.version] == [
        1,
        2,
        3,
    ]
    assert unchanged_map.owners == initial_map.owners
    assert (
        sharding.load_slot_map(spark, map_dir, 1),
        sharding.load_slot_map(spark, map_dir),
    ) == (initial_map, expanded_map)

    moved_rows = sharding.find_moved_rows(docs_df, initial_map, expanded_map).collect()
    assert {row.shard for row in moved_rows} == {8}
    slot_sizes = sharding.collect_slot_sizes(docs_df)
    for slot_map in (
        initial_map,
        expanded_map,
        sharding.balance_slots(slot_sizes, 5, expanded_map),
    ):
        assert max(compute_shard_sizes(slot_sizes, slot_map)) < 1.02 * min(
            compute_shard_sizes(slot_sizes, slot_map)
        )


def test_skips_partially_written_version(spark, tmp_path):
    docs_df = make_documents_df(spark, CORPUS[:50])
    initial_map = sharding.rebalance(docs_df, str(tmp_path), 2)
    (tmp_path / "version=2").mkdir()
    assert sharding.load_slot_map(spark, str(tmp_path)) == initial_map
    assert sharding.rebalance(docs_df, str(tmp_path), 3).version == 3


def test_rejects_more_shards_than_slots():
    with pytest.raises(ValueError):
        sharding.balance_slots([1, 2], 3)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    sharding.write_shards(
        docs_df,
        sharding.balance_slots(sharding.collect_slot_sizes(docs_df), 4),
        str(tmp_path / "shards"),
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((row[:2] for row in written_rows), key=repr) == sorted(
        make_edge_case_documents(), key=repr
    )
    assert {row.shard for row in written_rows} == {0, 1, 2, 3}


def test_query_balances_bytes_and_numbers_rows_within_each_shard(spark, medium_folder):
    rows = queries.balanced_shards(spark, medium_folder).collect()
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in read_table(spark, medium_folder, "documents").collect()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()
    )

    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(16))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    shard_sizes = [
        sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
