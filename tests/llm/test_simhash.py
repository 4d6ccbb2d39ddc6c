from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
import xxhash

from arrival_stability.llm import corpus, queries, simhash
from arrival_stability.llm.components import connected_components
from arrival_stability.session import create_small_df
from arrival_stability.sources.dataset import read_table
from tests.comparison import physical_plan
from tests.llm.corpora import make_documents_df, make_edge_case_documents


def reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[pos : pos + 3])
        for pos in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_near_duplicates(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 2:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    docs_with_ids = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in docs_with_ids
                    if other in groups[value]
                ),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 2), (2, 32), (3, 8), (4, 16)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segments
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    bits = [0, 1, 2, 3, 30, 31, 32, 60, 61, 62, 63]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, n % 5))
        for centre in centres
        for n in range(25)
    }
    signed = sorted(value - (value >> 63 << 64) for value in values)

    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed * 2], "fingerprint long"
    )
    expected = {
        (low, high)
        for low, high in combinations(signed, 2)
        if ((low ^ high) % 2**64).bit_count() <= distance
    }
    assert (
        set(
            map(
                tuple,
                simhash.find_near_duplicate_pairs(
                    fingerprints_df, distance, segments
                ).collect(),
            )
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        [*range(1001, 1300), 5000], 1000
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_documents(long_words=70_000)
    groups = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in groups
    ) == brute_force_near_duplicates(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduped_rows = simhash.drop_near_duplicates(
        make_documents_df(spark, make_edge_case_documents())
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [
        -7,
        900,
        903,
        904,
        905,
        906,
        907,
        907,
        908,
        909,
        910,
    ]


def test_query_matches_brute_force(spark, medium_folder):
    rows = (
        read_table(spark, medium_folder, "documents").select("doc_id", "text").collect()
    )
    expected = {
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in brute_force_near_duplicates(rows)
    }
    assert (
        set(map(tuple, queries.simhash_groups(spark, medium_folder).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "operator", [simhash.drop_near_duplicates, simhash.near_duplicate_groups]
)
def test_grid_join_does_not_broadcast_small_fingerprint_table(spark, operator):
    with mock.patch.object(
        simhash, "connected_components", wraps=connected_components
    ) as mock_components:
        operator(
            make_documents_df(
                spark, [(1, "one made up text"), (2, "another made up text")]
            )
        )
    plan = physical_plan(mock_components.call_args.args[0])
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def collect_physical_plans(operator, df):
    with mock.patch.object(
        corpus, "write_through", wraps=corpus.write_through
    ) as mock_write:
        result_df = operator(df)
    return "".join(
        map(
            physical_plan,
            [*(call.args[0] for call in mock_write.call_args_list), result_df],
        )
    )


@pytest.mark.parametrize(
    "operator", [simhash.drop_near_duplicates, simhash.near_duplicate_groups]
)
def test_does_not_broadcast_tables_that_scale_with_corpus_size(spark, operator):
    docs_df = make_documents_df(
        spark, [(1, "one made up text"), (2, "another made up text")]
    )
    assert "Broadcast" not in collect_physical_plans(operator, docs_df)


def test_connected_components_does_not_broadcast_edges(spark):
    plans = collect_physical_plans(
        connected_components, create_small_df(spark, [(1, 2), (2, 3)], "a long, b long")
    )
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
