from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrival_stability.llm import queries, suffix_dedup
from arrival_stability.llm.suffix_sort import MODULUS, Suffixes
from arrival_stability.sources.dataset import read_table
from tests.llm.corpora import make_documents_df, make_edge_case_documents, make_text


def brute_force_dedup(rows, min_length):
    """Return each row's ID, removed spans and retained bytes, computed using a set of all previously seen windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        is_removed = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                is_removed[start + 1 : start + min_length + 1] = True
            seen.add(data[start : start + min_length])
        spans = tuple(
            map(
                tuple,
                np.flatnonzero(is_removed[1:] != is_removed[:-1])
                .reshape(-1, 2)
                .tolist(),
            )
        )
        results[doc_id, text] = (
            doc_id,
            spans,
            np.frombuffer(data, np.uint8)[~is_removed[1:-1]].tobytes(),
        )
    return Counter(results[row] for row in rows)


def run_suffix_dedup(spark, rows, *args):
    result = suffix_dedup.remove_repeats(
        make_documents_df(spark, rows), *args
    ).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from(b"\0\1\2\xff"), min_size=1, max_size=14),
    st.integers(1, 9),
    st.sampled_from([MODULUS, 13]),
)
def test_suffix_sort_handles_hash_collisions(symbols, group_size, modulus):
    data = np.array(symbols, np.uint8)
    starts = np.arange(len(symbols))
    groups = starts // group_size
    order, lcp_array = Suffixes(data, starts, len(data) - starts).sort(groups, modulus)

    assert order.tolist() == sorted(
        starts, key=lambda start: (groups[start], symbols[start:])
    )
    for lower, upper, lcp in zip(order, order[1:], lcp_array[1:]):
        expected = len(os.path.commonprefix([symbols[lower:], symbols[upper:]]))
        assert lcp == (expected if groups[lower] == groups[upper] else -1)


def test_removes_only_duplicates_of_at_least_100_bytes(spark):
    long = make_text(60, "long").encode()[:100].hex()[:100]
    short = make_text(60, "short").encode().hex()[:99]
    rows = [
        (1, f"<{long}><{short}>"),
        (2, f"[{long}][{short}]"),
        (3, long[:50]),
        (4, long[50:]),
    ]
    spans_by_doc = {doc_id: spans for doc_id, spans, _ in run_suffix_dedup(spark, rows)}
    assert spans_by_doc == {1: (), 2: ((1, 101),), 3: (), 4: ()}


def test_edge_case_rows_match_brute_force(spark):
    assert run_suffix_dedup(spark, make_edge_case_documents()) == brute_force_dedup(
        make_edge_case_documents(), 100
    )


@pytest.mark.parametrize(
    ("length", "crowded_anchor"), [(1, 1000), (12, 1000), (12, 3), (26, 3)]
)
def test_dense_overlapping_repeats_match_brute_force(
    spark, monkeypatch, length, crowded_anchor
):
    monkeypatch.setattr(suffix_dedup, "SEGMENTS_AT_ONCE", 50)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aé", weights=[5, 1], k=rng.randrange(400)))
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(60), 60), texts))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        assert run_suffix_dedup(
            spark, rows, length, crowded_anchor
        ) == brute_force_dedup(rows, length)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_query_matches_brute_force(spark, small_folder):
    rows = [
        tuple(row)
        for row in read_table(spark, small_folder, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    expected = set()
    for doc_id, spans, retained_bytes in brute_force_dedup(rows, 100):
        num_removed = sum(end - start for start, end in spans)
        expected.add(
            (
                doc_id,
                len(retained_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert (
        set(map(tuple, queries.repeated_substrings(spark, small_folder).collect()))
        == expected
    )
