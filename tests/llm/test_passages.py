from __future__ import annotations

import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from arrival_stability.llm import corpus, crowded_passages, passages, queries
from arrival_stability.llm.arrays import mix64
from arrival_stability.llm.likeness import SimilarityConfig
from arrival_stability.session import create_small_df
from arrival_stability.sources.dataset import read_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    make_text,
    words,
)


def run_passage_dedup(spark, rows, num_partitions=3):
    return passages.remove_repeated_passages(
        make_documents_df(spark, rows, num_partitions)
    ).collect()


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 8))
def test_compact_windows_assign_each_passage_its_min_hash_exactly_once(values, width):
    hashes = mix64(np.array(values, np.uint64))
    _, lows, centres, highs = passages.compact_windows(
        hashes, np.array([0]), np.array([len(values)]), width
    )
    for start in range(len(values) - width + 1):
        covers = (
            (lows <= start)
            & (start <= centres)
            & (centres < start + width)
            & (start + width <= highs)
        )
        assert hashes[centres[covers]].tolist() == [hashes[start : start + width].min()]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=30),
    st.integers(1, 8),
)
def test_sliding_jaccard_matches_brute_force(pairs, width):
    left, right = np.array(pairs).T
    window_sets = [
        (set(left[pos : pos + width]), set(right[pos : pos + width]))
        for pos in range(len(pairs))
    ]
    assert passages.sliding_jaccard(left, right, width).tolist() == [
        len(a & b) / len(a | b) for a, b in window_sets
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 6)), min_size=1, max_size=12),
    st.integers(1, 4),
)
def test_interval_overlap_depth_matches_brute_force(intervals, depth):
    ranges = [range(start, start + extent + 1) for start, extent in intervals]
    expected = [
        any(sum(point in other for other in ranges) >= depth for point in interval)
        for interval in ranges
    ]
    starts, extents = np.array(intervals).T
    assert (
        passages.has_min_overlap_depth(starts, starts + extents, depth).tolist()
        == expected
    )


def test_duplicate_passage_is_kept_only_in_first_document(spark):
    shared = make_text(50, "shared")
    line = make_text(30, "line")
    rows = [
        (n, f"{make_text(20 + n, n)} a{n} {shared}\nb{n} {make_text(40, -n)} {line}")
        for n in range(40, 0, -1)
    ]
    for row in run_passage_dedup(spark, rows):
        n = row.doc_id
        assert row.text == (
            dict(rows)[n] if n == 1 else dict(rows)[n].replace(f"{shared}\n", "")
        )
        assert list(map(tuple, row.spans)) == ([] if n == 1 else [(21 + n, 71 + n)])
        assert {1, n - 1} - {0, n} <= set(row.source_doc_ids) <= set(range(1, n))


def test_removes_only_passages_meeting_similarity_threshold(spark):
    def make_edited_text(seed, positions):
        return " ".join(
            "edit" if pos in positions else word
            for pos, word in enumerate(words(50, seed))
        )

    # Editing one word gives a shingle Jaccard similarity of 41/51; editing two adjacent words gives 40/52.
    originals = [(n, make_text(50, n)) for n in range(400)]
    copies = [
        (1000 + n, make_edited_text(n, [20] if n < 300 else [20, 21]))
        for n in range(400)
    ]
    trimmed_ids = {
        row.doc_id for row in run_passage_dedup(spark, originals + copies) if row.spans
    }
    assert trimmed_ids <= set(range(1000, 1300))
    assert len(trimmed_ids) >= 0.97 * 300


def test_removes_long_passages_that_meet_threshold_only_as_a_whole(spark):
    def make_edited_text(length, seed):
        tokens = words(length, seed)
        return " ".join(
            [*tokens[: length // 2 - 1], "edit", "edit", *tokens[length // 2 + 1 :]]
        )

    # Two adjacent edits give a shingle Jaccard similarity of 50/62 for 60 words, but only 46/58 for 56 words.
    lengths = [*range(60, 91)] * 4 + [56] * 20
    originals = [
        (n, f"{make_text(n % 40, -n)} a {make_text(length, n)} b")
        for n, length in enumerate(lengths)
    ]
    copies = [
        (1000 + n, f"own start {make_edited_text(length, n)} own end")
        for n, length in enumerate(lengths)
    ]
    result = {
        row.doc_id: row.text for row in run_passage_dedup(spark, originals + copies)
    }
    assert all(result[doc_id] == text for doc_id, text in originals + copies[-20:])
    assert (
        sum(result[doc_id] == "own start own end" for doc_id, _ in copies[:-20]) == 124
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=30),
    st.integers(1, 8),
)
def test_find_similar_spans_matches_brute_force(pairs, width):
    left, right = np.array(pairs).T
    match_positions = np.flatnonzero(left == right)
    expected = set()
    for first in match_positions:
        for last in match_positions[match_positions >= first + width - 1]:
            left_set = set(left[first : last + 1])
            right_set = set(right[first : last + 1])
            if len(left_set & right_set) / len(left_set | right_set) >= 0.8:
                expected.update(range(first, last + 1))
    spans = passages.find_similar_spans(
        SimilarityConfig(passage_words=width, shingle_words=1), left, right
    )
    assert {pos for first, last in spans for pos in range(first, last + 1)} == expected


def test_fully_removes_copy_with_inserted_and_deleted_words(spark):
    original = words(400, "original")
    copy = original[:120] + ["inserted"] + original[120:260] + original[261:]
    result = {
        row.doc_id: row.text
        for row in run_passage_dedup(
            spark, [(1, " ".join(original)), (2, " ".join(copy))]
        )
    }
    assert result[1] == " ".join(original)
    assert result[2].split() in ([], ["inserted"])


def test_detects_copy_despite_earlier_fragments_or_dissimilar_original(spark):
    rows = []
    for n in range(0, 1000, 10):
        passage = words(60, n)
        version_1 = words(50, f"version {n}")
        version_2 = [*version_1[:10], "edit", *version_1[11:]]
        version_3 = [*version_2[:35], "edit", *version_2[36:]]
        texts = [
            words(30, -n) + passage[:35],
            passage[25:] + words(30, ~n),
            passage,
            passage,
            version_1,
            version_2,
            version_3,
        ]
        rows += [(n + offset, " ".join(text)) for offset, text in enumerate(texts)]
    trimmed_counts = Counter(
        row.doc_id % 10 for row in run_passage_dedup(spark, rows) if row.spans
    )
    assert set(trimmed_counts) == {3, 5, 6}
    assert trimmed_counts[3] == 100 and min(trimmed_counts.values()) >= 97


def test_edge_case_results_are_independent_of_partitioning(spark):
    expected = [
        (doc_id, "" if doc_id in (905, 2**62) else text)
        for doc_id, text in make_edge_case_documents()
    ]
    for num_partitions in (1, 8):
        result = [
            (row.doc_id, row.text)
            for row in run_passage_dedup(
                spark, make_edge_case_documents(), num_partitions
            )
        ]
        assert sorted(result, key=repr) == sorted(expected, key=repr)


def brute_force_passage_starts(texts):
    """Yield, for each text, the start positions of passages similar to any passage in an earlier text."""
    inverted_index = defaultdict(list)
    earlier_shingles = []
    for text in texts:
        tokens = text.encode().lower().split()
        shingles = list(map(hash, zip(*(tokens[offset:] for offset in range(5)))))
        matched_starts = []
        for start in range(len(shingles) - 45):
            passage = set(shingles[start : start + 46])
            # Prefix filter: a match lacks at most a fifth of the shingles, so it shares one from any larger subset.
            posting_lists = sorted(
                (
                    inverted_index[shingle]
                    for shingle in passage
                    if shingle in inverted_index
                ),
                key=len,
            )
            probes = posting_lists[
                : max(len(posting_lists) - len(passage) + len(passage) // 5 + 1, 0)
            ]
            candidates = (
                set(earlier_shingles[text_idx][candidate_start : candidate_start + 46])
                for text_idx, pos in (
                    posting for postings in probes for posting in postings
                )
                for candidate_start in range(
                    max(pos - 45, 0), min(pos, len(earlier_shingles[text_idx]) - 46) + 1
                )
            )
            if any(
                len(passage & candidate) >= 0.8 * len(passage | candidate)
                for candidate in candidates
            ):
                matched_starts.append(start)
        yield matched_starts
        for pos, shingle in enumerate(shingles):
            inverted_index[shingle].append((len(earlier_shingles), pos))
        earlier_shingles.append(shingles)


def brute_force_variable_length_passages(texts):
    """Yield each text's word positions in passages of 50+ words similar to an earlier one with the same end shingles."""
    inverted_index = defaultdict(list)
    earlier_shingles = []
    for text in texts:
        tokens = text.encode().lower().split()
        shingles = list(map(hash, zip(*(tokens[offset:] for offset in range(5)))))
        alignments = defaultdict(set)
        duplicate_positions = set()
        for pos, shingle in enumerate(shingles):
            for text_idx, source_pos in inverted_index.get(shingle, ()):
                alignments[text_idx, source_pos - pos].add(pos)
        for (text_idx, shift), match_positions in alignments.items():
            for first in (
                pos for pos in match_positions if pos - 1 not in match_positions
            ):
                current_set = set()
                source_set = set()
                union = set()
                end = first
                for last in range(first, max(match_positions) + 1):
                    current_set.add(shingles[last])
                    source_set.add(earlier_shingles[text_idx][last + shift])
                    union.update(
                        (shingles[last], earlier_shingles[text_idx][last + shift])
                    )
                    if (
                        last in match_positions
                        and last - first >= 45
                        and 5 * (len(current_set) + len(source_set)) >= 9 * len(union)
                    ):
                        end = last + 5
                duplicate_positions.update(range(first, end))
        yield duplicate_positions
        for source_pos, shingle in enumerate(shingles):
            inverted_index[shingle].append((len(earlier_shingles), source_pos))
        earlier_shingles.append(shingles)


def test_detects_boilerplate_passages_despite_many_unrelated_candidates(spark):
    rng = random.Random(3)
    lines = [make_text(10, f"line {n}") for n in range(8)]
    texts = [" ".join(rng.choices(lines, k=6)) for _ in range(160)]
    texts += texts[40:120]
    rows = sorted(run_passage_dedup(spark, list(enumerate(texts))))
    for row, starts in zip(rows, brute_force_passage_starts(texts), strict=True):
        removed = {pos for start, end in row.spans for pos in range(start, end)}
        assert removed <= {start + offset for start in starts for offset in range(50)}
    assert sum(row.text != "" for row in rows[160:]) == 0

    seen, missed = set(), set()
    for row, tokens in zip(rows, map(str.split, texts)):
        doc_passages = [
            tuple(tokens[start : start + 50]) for start in range(len(tokens) - 49)
        ]
        verbatim = {
            start + offset
            for start, passage in enumerate(doc_passages)
            if passage in seen
            for offset in range(50)
        }
        missed |= {
            (row.doc_id, pos)
            for pos in verbatim
            if not any(start <= pos < end for start, end in row.spans)
        }
        seen.update(doc_passages)
    assert len(missed) == 0


def test_fully_removes_exact_duplicate_among_near_duplicates_with_different_endings(
    spark,
):
    rows = []
    for n in range(0, 2000, 100):
        passage = words(50, n)
        rows += [
            (n + offset, " ".join(passage[:46] + [f"end{offset}"] * 4))
            for offset in range(40)
            if offset != 20
        ]
        rows += [(n + 20, " ".join(passage)), (n + 40, " ".join(passage))]
    assert (
        sum(
            len(row.text.split())
            for row in run_passage_dedup(spark, rows)
            if row.doc_id % 100 == 40
        )
        == 0
    )


def test_crowded_passage_search_is_exact_for_repetitive_text(spark):
    rng = random.Random(4)
    config = SimilarityConfig(passage_words=12, shingle_words=3, similarity=0.7)
    texts = [
        rng.choices("abcd", weights=[6, 3, 2, 1], k=rng.randint(12, 30))
        for _ in range(60)
    ]
    texts += texts[:5]
    shingle_sets = [
        [
            set(zip(*(text[start + offset : start + 12] for offset in range(3))))
            for start in range(len(text) - 11)
        ]
        for text in texts
    ]
    expected = {
        (n, start, source_id)
        for n, doc_passages in enumerate(shingle_sets)
        for start, passage in enumerate(doc_passages)
        for source_id in range(n)
        if any(
            len(passage & other) / len(passage | other) >= 0.7
            for other in shingle_sets[source_id]
        )
    }

    # Give each passage its own chunk, 100 words apart, so that a result's start position identifies its chunk.
    rows = [
        (n, n, 100 * start, " ".join(text[start : start + 12]).encode(), [0])
        for n, text in enumerate(texts)
        for start in range(len(text) - 11)
    ]
    chunks_df = create_small_df(
        spark,
        rows,
        "doc_id long, identity long, start long, text binary, open array<long>",
    )
    duplicates = crowded_passages.search(chunks_df, config).collect()
    actual = {(row.identity, row.start // 100, row.source_doc_id) for row in duplicates}
    assert actual < expected
    assert {match[:2] for match in actual} == {match[:2] for match in expected}

    expected_positions = set()
    for n, start, source_id in expected:
        passage = shingle_sets[n][start]
        source_shingles = set().union(
            *(
                other
                for other in shingle_sets[source_id]
                if len(passage & other) / len(passage | other) >= 0.7
            )
        )
        common = [
            pos
            for pos in range(10)
            if tuple(texts[n][start + pos : start + pos + 3]) in source_shingles
        ]
        expected_positions |= {
            (n, 100 * start + pos) for pos in range(common[0], common[-1] + 3)
        }
    assert {
        (row.identity, pos) for row in duplicates for pos in range(row.start, row.end)
    } == expected_positions


def test_query_matches_brute_force_without_false_positives(spark, medium_folder):
    docs = read_table(spark, medium_folder, "documents").orderBy("doc_id").collect()
    rows = sorted(queries.repeated_passages(spark, medium_folder).collect())
    is_detected = []
    texts = [doc.text for doc in docs]
    for row, starts, required_positions in zip(
        rows,
        brute_force_passage_starts(texts),
        brute_force_variable_length_passages(texts),
        strict=True,
    ):
        removed = {pos for start, end in row.spans for pos in range(start, end)}
        assert required_positions <= removed
        assert removed - required_positions <= {
            start + offset for start in starts for offset in range(50)
        }
        assert row.n_removed_words == len(removed)
        is_detected += [
            len(removed.intersection(range(start, start + 50))) >= 45
            for start in starts
        ]
    assert len(is_detected) > 10_000
    assert np.mean(is_detected) >= 0.999


def get_upstream_tables(table_name, mock_write):
    """Return the names of the materialized tables that were read to compute ``table_name``."""
    dfs = [
        call.args[0]
        for call in mock_write.call_args_list
        if f"/{table_name}-" in call.args[1]
    ]
    return {
        path.split("/")[-2].partition("-")[0] for df in dfs for path in df.inputFiles()
    }


def test_windows_and_texts_are_shuffled_in_separate_steps(spark):
    with mock.patch.object(passages, "stored", wraps=corpus.stored) as mock_stored:
        passages.remove_repeated_passages(
            make_documents_df(spark, [(n, make_text(80, "copied")) for n in range(2)])
        )
    (checked_df,) = (
        call.args[0] for call in mock_stored.call_args_list if call.args[1] == "checked"
    )
    assert {
        path.split("/")[-2].partition("-")[0] for path in checked_df.inputFiles()
    } == {"requests", "crowded"}


def test_search_batches_shuffle_only_candidate_chunks(spark):
    texts = [make_text(50, "copied")] * 2 + [make_text(50, n) for n in range(20)]
    rows = [(n, n, 0, text.encode(), [0]) for n, text in enumerate(texts)]
    chunks_df = create_small_df(
        spark,
        rows,
        "doc_id long, identity long, start long, text binary, open array<long>",
    )
    with mock.patch.object(
        corpus, "write_through", wraps=corpus.write_through
    ) as mock_write:
        assert crowded_passages.search(chunks_df, SimilarityConfig()).collect() == [
            (1, 0, 50, 0)
        ]
    assert "sources" not in get_upstream_tables("alike", mock_write)
    assert [
        call.args[0].count()
        for call in mock_write.call_args_list
        if "/compared-" in call.args[1]
    ] == [2, 1]
