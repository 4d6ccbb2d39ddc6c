"""Exact substring deduplication: remove every long substring that also starts at an earlier position in the corpus.

Each window of `min_bytes` has an anchor (minimizer), its short substring with the smallest hash. Equal windows have
the same anchor at the same offset, so the suffix array is only needed at anchors and can be partitioned by anchor:

1. Shuffle all anchor hashes to find the duplicated ones. This filters out most of the text.
2. Partition the text segments around duplicated anchors by anchor hash.
3. In each task, sort the suffixes that start at the anchor and the reversed text that precedes it. Two segments share
   a window if their common prefixes in both directions are long enough. Only the first occurrence is kept.

Hashes are only used for partitioning and sorting. Window equality is always verified on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.llm import arrays
from arrival_stability.llm.corpus import (
    nest_rows,
    identity,
    seniority,
    stored,
    text_bytes,
    unnest_rows,
)
from arrival_stability.llm.recurring import (
    classify_keys_in_batch,
    filter_duplicate_keys,
)
from arrival_stability.llm.suffix_sort import Suffixes
from arrival_stability.llm.words import hash_ranges

MIN_BYTES = 100
HOT_ANCHOR_THRESHOLD = 50_000
WINDOWS_PER_BATCH = 1 << 15
SEGMENTS_AT_ONCE = 20_000

# A row is either a segment's `bytes`, with `lead` bytes before the anchor, or a known duplicate range ending at `end`.
SEGMENT_SCHEMA = "key long, seniority long, identity long, start long, end long, lead long, bytes binary"
POSITION_COLUMNS = ["seniority", "identity", "start"]


class Segments(NamedTuple):
    """Runs of windows that share an anchor: the anchor hash, row index, and offsets into the concatenated texts."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Segments:
        return Segments(*(column[indexer] for column in self))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return every row with its removed `spans` (`start` and `end` UTF-8 byte offsets) and the remaining `kept` bytes.

    A byte is removed if it is covered by a substring of `min_bytes` that also starts earlier, either in a document
    with a smaller id or in the same text. Substrings never cross document boundaries, may overlap, and are matched
    against the original input. A span may end inside a multi-byte character. Null texts are treated as empty, and
    null ids sort first. Different texts with the same id are ordered by hash. Rows with the same id and text count
    as one document and all get the same result. Other columns are passed through.

    To handle skew, the windows of an anchor that occurs more than `crowded_anchor` times are partitioned individually
    by their own hash. This bounds how much a task sorts at once and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    texts_df = docs.select(identity().alias("identity"), text_bytes().alias("text"))
    anchors_df = texts_df.mapInArrow(
        partial(_emit_anchors, min_bytes),
        "key long, identity long, role byte, uses long",
    )
    duplicate_anchors_df = stored(filter_duplicate_keys(anchors_df), "anchors")
    hot_anchors_df = (
        duplicate_anchors_df.groupBy("key")
        .agg(F.sum("uses").alias("count"))
        .where(F.col("count") > crowded_anchor)
    )
    flagged_df = duplicate_anchors_df.join(
        stored(hot_anchors_df, "crowded-anchors"), "key", "left"
    )
    doc_anchors_df = flagged_df.groupBy("identity").agg(
        F.collect_set("key").alias("shared"),
        F.collect_set(F.when(F.isnotnull("count"), F.col("key"))).alias("crowded"),
    )

    # Both joins read whole rows so that Spark reuses the exchange and shuffles the corpus only once.
    nested_df = nest_rows(docs)
    segments_df = (
        nested_df.join(doc_anchors_df, "identity")
        .withColumns(
            {"seniority": seniority("row.doc_id"), "text": text_bytes("row.text")}
        )
        .mapInArrow(partial(_emit_segments, min_bytes), SEGMENT_SCHEMA)
    )
    duplicates_df = (
        segments_df.repartition("key")
        .sortWithinPartitions("key", *POSITION_COLUMNS)
        .mapInArrow(
            partial(_find_duplicate_ranges, min_bytes), "identity long, range long"
        )
    )
    ranges_df = duplicates_df.groupBy("identity").agg(
        F.collect_set("range").alias("ranges")
    )
    remove_ranges_udf = F.arrow_udf(
        _remove_ranges, "spans array<struct<start long, end long>>, kept binary"
    )
    affected_text = F.when(F.isnotnull("ranges"), text_bytes("row.text")).otherwise(
        F.lit(b"")
    )
    result_df = nested_df.join(ranges_df, "identity", "left").select(
        "row", remove_ranges_udf(affected_text, "ranges").alias("cut")
    )
    deduplicated_text = F.when(F.size("cut.spans") > 0, F.col("cut.kept")).otherwise(
        text_bytes("row.text")
    )
    return unnest_rows(result_df, spans=F.col("cut.spans"), kept=deduplicated_text)


def build_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> Segments:
    """Group windows into segments by anchor. Each window that lies within a single text is in exactly one segment."""
    num_windows = max(len(data) - min_bytes + 1, 0)
    run_batches = [np.zeros((3, 0), np.int64)]
    for start in range(0, num_windows, WINDOWS_PER_BATCH):
        keys, run_starts, anchors = _find_anchor_changes(
            data[start : start + WINDOWS_PER_BATCH + min_bytes - 1], min_bytes
        )
        run_batches.append(np.stack([keys, run_starts + start, anchors + start]))
    runs = np.concatenate(run_batches, axis=1)
    keys, run_starts, anchors = runs[:, arrays.changes(runs[2])]
    rows = np.searchsorted(offsets, anchors, side="right") - 1
    starts = np.maximum(run_starts, offsets[rows])
    ends = np.minimum(
        np.append(run_starts, num_windows)[1:] + min_bytes - 1, offsets[rows + 1]
    )
    return Segments(keys, rows, starts, anchors, ends).take(ends - starts >= min_bytes)


def _find_anchor_changes(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, window offset and anchor offset for each window where the anchor changes."""
    anchor_bytes = 1 << (max(min_bytes // 3, 1).bit_length() - 1)
    width = min(anchor_bytes, 8)
    hashes = arrays.mix64(
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
            np.uint64
        )
    )
    while width < anchor_bytes:
        hashes = (
            hashes[:-width] * (arrays.GOLDEN_RATIO_64 + np.uint64(width))
            + hashes[width:]
        )
        width *= 2

    # Pack the offset into the low bits so that the minimum identifies the leftmost anchor with the smallest hash.
    offset_mask = np.uint64((1 << (WINDOWS_PER_BATCH + min_bytes).bit_length()) - 1)
    rolling_min = hashes & ~offset_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    num_candidates = min_bytes - anchor_bytes + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    run_starts = np.flatnonzero(arrays.changes(rolling_min))
    anchors = (rolling_min[run_starts] & offset_mask).view(np.int64)
    return hashes[anchors].view(np.int64), run_starts, anchors


def _emit_anchors(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches):
        segments = build_anchored_segments(
            *arrays.flatten_bytes(batch["text"]), min_bytes
        )
        composite_keys = pd.factorize(segments.keys)[0] << 32 | segments.rows
        _, first_indices, counts = np.unique(
            composite_keys, return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "key": segments.keys[first_indices],
                "identity": batch["identity"].take(segments.rows[first_indices]),
                "role": classify_keys_in_batch(segments.keys)[first_indices],
                "uses": counts,
            }
        )


def _emit_segments(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of duplicated anchors. Duplicates within a batch are resolved here and emitted as ranges."""
    for batch in arrays.chunks(batches, 4 * arrays.CHUNK_BYTES):
        order = np.lexsort(
            [batch["identity"].to_numpy(), batch["seniority"].to_numpy()]
        )
        docs = batch.drop_columns("row").take(
            order[arrays.changes(batch["identity"].to_numpy()[order])]
        )
        data, offsets = arrays.flatten_bytes(docs["text"])
        candidates = build_anchored_segments(data, offsets, min_bytes)
        candidates = candidates.take(
            pd.Index(candidates.keys).isin(docs["shared"].flatten().to_numpy())
        )
        hot_keys = np.unique(docs["crowded"].flatten().to_numpy())

        def deduplicate_locally(
            segments: Segments, split_keys: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(segments.keys), SEGMENTS_AT_ONCE):
                chunk = segments.take(slice(start, start + SEGMENTS_AT_ONCE))
                contents = arrays.extract_byte_ranges(data, chunk.starts, chunk.ends)
                is_duplicate = pd.Index(
                    contents.dictionary_encode().indices.to_numpy()
                ).duplicated()
                needs_split = ~is_duplicate & np.isin(chunk.keys, split_keys)
                needs_comparison = ~is_duplicate & ~needs_split
                yield _build_duplicate_batch(docs, offsets, chunk.take(is_duplicate))
                yield _build_segment_batch(
                    docs,
                    offsets,
                    chunk.take(needs_comparison),
                    contents.filter(needs_comparison),
                )
                if needs_split.any():
                    yield from deduplicate_locally(
                        _split_into_windows(data, chunk.take(needs_split), min_bytes),
                        split_keys[:0],
                    )

        yield from deduplicate_locally(candidates, hot_keys)


def _split_into_windows(
    data: np.ndarray, segments: Segments, min_bytes: int
) -> Segments:
    segment_indices, window_offsets = arrays.expand_runs(
        segments.ends - segments.starts - min_bytes + 1
    )
    starts = segments.starts[segment_indices] + window_offsets
    start_chunks = np.split(
        starts, range(SEGMENTS_AT_ONCE, len(starts), SEGMENTS_AT_ONCE)
    )
    keys = np.concatenate(
        [hash_ranges(data, chunk, chunk + min_bytes) for chunk in start_chunks]
    ).view(np.int64)
    return Segments(
        keys, segments.rows[segment_indices], starts, starts, starts + min_bytes
    )


def _build_segment_batch(
    docs: pa.RecordBatch, offsets: np.ndarray, segments: Segments, contents: pa.Array
) -> pa.RecordBatch:
    starts = segments.starts - offsets[segments.rows]
    ends = pa.nulls(len(contents), pa.int64())
    return _rows(
        docs,
        segments.keys,
        segments.rows,
        starts,
        ends,
        segments.anchors - segments.starts,
        contents,
    )


def _build_duplicate_batch(
    docs: pa.RecordBatch, offsets: np.ndarray, repeats: Segments
) -> pa.RecordBatch:
    doc_starts = offsets[repeats.rows]
    rows, starts, ends = arrays.merge_ranges(
        repeats.rows, repeats.starts - doc_starts, repeats.ends - doc_starts
    )
    synthetic_keys = docs["identity"].to_numpy()[rows] ^ starts
    return _rows(
        docs,
        synthetic_keys,
        rows,
        starts,
        ends,
        np.zeros_like(starts),
        pa.nulls(len(rows), pa.binary()),
    )


def _rows(
    docs: pa.RecordBatch,
    keys: np.ndarray,
    rows: np.ndarray,
    *other_columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    columns = [
        keys,
        docs["seniority"].take(rows),
        docs["identity"].take(rows),
        *other_columns,
    ]
    return pa.record_batch(
        columns, names=["key", *POSITION_COLUMNS, "end", "lead", "bytes"]
    )


def _find_duplicate_ranges(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges from segments sorted by anchor and then by corpus position.

    An anchor may continue in the next batch. Only its segments that contain the first occurrence of a window are
    carried over.
    """
    buffered, num_carried = [], 0
    for batch in batches:
        known_duplicates = batch.filter(batch["end"].is_valid())
        yield _build_range_batch(
            *(
                known_duplicates[name].to_numpy()
                for name in ("identity", "start", "end")
            )
        )
        buffered.append(batch.filter(batch["end"].is_null()))
        if sum(map(len, buffered)) >= max(SEGMENTS_AT_ONCE, 2 * num_carried):
            duplicate_ranges, carryover = _compare_segments(
                pa.concat_batches(buffered), min_bytes
            )
            yield duplicate_ranges
            buffered = [carryover]
            num_carried = len(carryover)
    if sum(map(len, buffered)) > num_carried:
        yield _compare_segments(pa.concat_batches(buffered), min_bytes)[0]


def _compare_segments(
    segments: pa.RecordBatch, min_bytes: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the ranges of windows seen in an earlier segment, and the last anchor's segments with a new window."""
    segments = segments.filter(
        arrays.changes(
            *(segments[name].to_numpy() for name in ("key", *POSITION_COLUMNS))
        )
    )
    keys = segments["key"].to_numpy()
    prefix_lengths = segments["lead"].to_numpy()
    data, offsets = arrays.flatten_bytes(segments["bytes"])
    anchors = offsets[:-1] + prefix_lengths
    suffix_lengths = np.diff(offsets) - prefix_lengths
    forward_order, forward_lcp = Suffixes(data, anchors, suffix_lengths).sort(keys)
    backward_order, backward_lcp = Suffixes(
        data[::-1], len(data) - anchors, prefix_lengths
    ).sort(keys)
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)

    # Column `n + 1` marks whether the window at byte offset `n` of the segment is a duplicate.
    is_duplicate = np.zeros((len(keys), prefix_lengths.max() + 3), bool)
    for prefix_length in range(prefix_lengths.max() + 1):
        candidates = np.flatnonzero(
            (prefix_lengths >= prefix_length)
            & (suffix_lengths >= min_bytes - prefix_length)
        )
        forward_groups = np.cumsum(forward_lcp < min_bytes - prefix_length)[
            forward_rank[candidates]
        ]
        backward_groups = np.cumsum(backward_lcp < prefix_length)[
            backward_rank[candidates]
        ]
        duplicates = candidates[
            pd.Index(forward_groups * (len(keys) + 1) + backward_groups).duplicated()
        ]
        is_duplicate[duplicates, prefix_lengths[duplicates] - prefix_length + 1] = True

    segment_indices, edges = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
    positions = segments["start"].to_numpy()[segment_indices] + edges
    ranges = _build_range_batch(
        segments["identity"].to_numpy()[segment_indices[::2]],
        positions[::2],
        positions[1::2] + min_bytes - 1,
    )
    has_new_window = (
        is_duplicate.sum(axis=1) < prefix_lengths + suffix_lengths - min_bytes + 1
    )
    return ranges, segments.filter(has_new_window & (keys == keys[-1]))


def _build_range_batch(
    identities: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Pack each range into a long, with the start in the upper 32 bits and the length in the lower 32 bits."""
    return pa.record_batch(
        {"identity": identities, "range": starts << 32 | ends - starts}
    )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    parent_indices, packed_ranges = arrays.flatten_lists(ranges)
    starts, lengths = np.divmod(packed_ranges.to_numpy(), 1 << 32)
    rows, starts, ends = arrays.merge_ranges(parent_indices, starts, starts + lengths)
    spans = arrays.list_array(
        rows, arrays.struct_array(start=starts, end=ends), len(texts)
    )
    return arrays.struct_array(
        spans=spans, kept=arrays.remove_byte_ranges(texts, rows, starts, ends)
    )
