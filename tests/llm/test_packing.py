from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arrival_stability.llm import packing, queries, tokens
from arrival_stability.llm.packing_plan import (
    PackingPlan,
    enumerate_packing_strategies,
    solve_repeat_counts,
)
from arrival_stability.sources.dataset import read_table
from tests.llm.corpora import make_documents_df, make_edge_case_documents

EDGE_CASE_TEXT = (
    "It's é ́x ΟΔΟΣ İ\x1c\x85  <|endoftext|> a<|endoftext|>b 12,5 ' s ~ a~b"
)


def compute_sequence_sizes(histogram, plan):
    lengths = np.repeat(*np.array(sorted(histogram.items(), reverse=True)).T)
    first_ranks, first_sequences, pieces_per_sequence = np.array(plan.runs).T
    run_indices = (
        np.searchsorted(first_ranks, np.arange(len(lengths)), side="right") - 1
    )
    return np.bincount(
        first_sequences[run_indices]
        + (np.arange(len(lengths)) - first_ranks[run_indices])
        // pieces_per_sequence[run_indices],
        lengths,
    )


@settings(deadline=None, max_examples=120)
@given(st.data(), st.sampled_from([1, 7, 40, 300]), st.integers(1, 3))
def test_plan_assigns_all_pieces_without_exceeding_sequence_length(
    data, sequence_length, depth
):
    histogram = data.draw(
        st.dictionaries(
            st.integers(1, sequence_length), st.integers(1, 200), min_size=1
        )
    )
    plan = PackingPlan(histogram, sequence_length, depth)
    sizes = compute_sequence_sizes(histogram, plan)
    assert len(sizes) == plan.sequences
    assert 0 < sizes.min() and sizes.max() <= sequence_length


def test_least_squares_recovers_exact_packing():
    strategies = np.array(list(enumerate_packing_strategies(12, 3, 12)))
    histogram = np.bincount(
        [5, 4, 3] * 70 + [7, 5] * 30 + [8, 2, 2] * 11, minlength=13
    ).astype(float)
    repeat_counts = solve_repeat_counts(strategies, histogram)
    assert repeat_counts.min() >= 0
    assert np.bincount(strategies.ravel(), repeat_counts.repeat(3))[
        1:
    ] == pytest.approx(histogram[1:], abs=1e-6)


def test_least_squares_outperforms_best_fit():
    # Best-fit packing pairs the length-5 pieces, leaving a sixth of each of those sequences as padding.
    assert PackingPlan({5: 600, 4: 600, 3: 600}, 12).sequences == 600


def test_plan_size_stays_bounded_for_billions_of_pieces():
    histogram = {length: int(1e8 * np.exp(-length / 600)) for length in range(20, 2049)}
    plan = PackingPlan(histogram, 2048)
    assert len(plan.runs) < 20_000
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.99 * 2048 * plan.sequences
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_token_ids_of_edge_case_rows(spark, file):
    rows = [*make_edge_case_documents(), (1, EDGE_CASE_TEXT)]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, ids[start : start + 200]) for start in range(0, len(ids), 200)
        )

    actual = Counter()
    packed_df = packing.pack_sequences(
        tokens.tokenize_into_pieces(
            make_documents_df(spark, rows), 200, tokenizer_path
        ),
        200,
    )
    for row in packing.sequences(packed_df, 200, pad_id=7).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.tokens :] == [7] * (
            0 if row.tokens.bit_count() == 1 else 200 - row.tokens
        )
        ends = [*row.offsets[1:], row.tokens]
        actual.update(
            (doc_id, tuple(ids[start:end]))
            for doc_id, start, end in zip(row.doc_ids, row.offsets, ends)
        )
    assert actual == expected


def test_rejects_pieces_longer_than_sequence_length(spark):
    with pytest.raises(ValueError):
        packing.pack_sequences(
            tokens.tokenize_into_pieces(
                make_documents_df(spark, [(1, "a b c d e f")]), 8
            ),
            window=4,
        )


def test_query_packs_all_tokens_with_minimal_padding(spark, medium_folder):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    expected = []
    for doc in read_table(spark, medium_folder, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
        expected += [
            (doc.doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces
        ]

    rows = queries.packed_pieces(spark, medium_folder).collect()
    sequence_sizes = defaultdict(int)
    assert sorted(row[:5] for row in rows) == sorted(expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_sizes[row.sequence_id]
        sequence_sizes[row.sequence_id] += row.length
    assert sorted(sequence_sizes) == list(range(len(sequence_sizes)))
    assert max(sequence_sizes.values()) == 2048
    assert sum(sequence_sizes.values()) > 0.99 * 2048 * len(sequence_sizes)
