"""Tests for benchmark decontamination, using synthetic benchmark items and edited copies of them."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from arrival_stability.llm import cgk, decontamination, queries
from arrival_stability.session import create_small_df
from arrival_stability.sources.dataset import read_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    make_text,
    words,
)

BENCHMARK_ITEMS = [(n, make_text(10 + 3 * n, f"item {n}")) for n in range(25)]


def min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, seed):
    rng = random.Random(seed)
    edited_words = text.split()
    for edit_index in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(
            len(edited_words)
        ), rng.choice([(1, 1), (1, 0), (0, 1)])
        edited_words[position : position + num_deleted] = [
            f"edit{edit_index}"
        ] * num_inserted
    return edited_words


def search(spark, rows, items, **options):
    benchmark_df = create_small_df(spark, items, "item_id long, text string")
    result_df = decontamination.with_benchmark_matches(
        make_documents_df(spark, rows),
        benchmark_df,
        decontamination.SearchConfig(**options),
    )
    return result_df.collect()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_alignment_matches_dynamic_programming(item, text):
    assert cgk.find_best_alignment(item, text)[0] == min_edit_distance(item, text)


def test_edited_items_meet_target_recall_without_false_positives(spark):
    rows, expected = [], {}
    for doc_id in range(600):
        item_id, item = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)]
        max_distance = len(item.split()) // 5
        edited_item = apply_random_edits(
            item, max_distance if doc_id < 500 else 3 * max_distance, doc_id
        )
        doc_words = (
            words(doc_id % 3 * 20, doc_id)
            + edited_item
            + words(doc_id % 2 * 20, -doc_id)
        )
        rows.append((doc_id, " ".join(doc_words)))
        if (distance := min_edit_distance(item.split(), doc_words)) <= max_distance:
            expected[doc_id, item_id] = distance

    actual = {
        (row.doc_id, match.item_id): match.distance
        for row in search(spark, rows, BENCHMARK_ITEMS)
        for match in row.matches
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.97 * len(expected)


def test_handles_edge_case_rows_and_items_across_multiple_blocks(spark):
    uppercase_item = BENCHMARK_ITEMS[4][1].upper().replace(" ", ",\n")
    first_half = BENCHMARK_ITEMS[9][1][:90]
    second_half = BENCHMARK_ITEMS[9][1][90:]
    rows = [
        (1, f"{make_text(300_000, 1)} {uppercase_item}"),
        (2, first_half),
        (3, second_half),
        *make_edge_case_documents(),
    ]
    rows += [
        (
            4,
            f"{BENCHMARK_ITEMS[0][1]} and {BENCHMARK_ITEMS[24][1]} {BENCHMARK_ITEMS[0][1]}",
        )
    ] * 2
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (30, None),
        (31, " ?! "),
        (None, "one"),
    ]

    actual = search(spark, rows, items, block_bytes=2500)
    assert len(actual) == len(rows)
    assert sorted(
        (row.doc_id, [tuple(match) for match in row.matches])
        for row in actual
        if row.matches
    ) == [
        (1, [(4, 0, 300_022)]),
        *[(4, [(0, 0, 10), (24, 0, 93)])] * 2,
        (903, [(None, 0, 1)]),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    benchmark_df = create_small_df(spark, [], "item_id long, text string")
    assert decontamination.drop_contaminated(
        make_documents_df(spark, BENCHMARK_ITEMS), benchmark_df
    ).count() == len(BENCHMARK_ITEMS)


def test_query_finds_all_exact_matches(spark, medium_folder):
    items = read_table(spark, medium_folder, "benchmark").collect()
    docs = read_table(spark, medium_folder, "documents").collect()
    exact_matches = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    rows = queries.benchmark_contamination(spark, medium_folder).collect()
    actual = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert len(rows) == len(docs)
    assert exact_matches and exact_matches <= actual
    assert len(actual) <= 1.2 * len(exact_matches)
