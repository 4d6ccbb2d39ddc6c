"""NumPy and Arrow helpers for processing record batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process text in chunks of this size because intermediate arrays use many times more memory than the text.
CHUNK_BYTES = 1 << 20

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_salts(count: int, seed: int) -> np.ndarray:
    """Generate salts for `count` hash functions. For a given seed, a shorter result is a prefix of a longer one."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64 + np.uint64(seed)
    )


def iter_row_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row slices of about `target_bytes` each. Individual texts are never split."""
    return iter_slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def iter_slices_by_size(
    sizes: np.ndarray, target_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    boundaries = [
        *np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // target_size)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `target_bytes` in their `text` column."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = (
        np.frombuffer(
            offsets_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
        )
        if len(large_binary)
        else np.zeros(1, np.int64)
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges, which may overlap, into a binary array."""
    view = memoryview(data)
    return pa.array(
        [bytes(view[start:end]) for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def list_array(row_indices: np.ndarray, values: pa.Array, num_rows: int) -> pa.Array:
    """Group values by row index into a list array of length `num_rows`. `row_indices` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row indices and flattened values (the inverse of `list_array`). Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets by taking their prefix sums, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def sliding_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sum of each sliding window of `window_size` values."""
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


def count_range_coverage(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Count the half-open ranges that cover each of `length` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=length + 1)
        - np.bincount(ends, minlength=length + 1)
    )[:length]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    is_changed = np.zeros(len(columns[0]), bool)
    is_changed[:1] = True
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def interleave(evens: np.ndarray, odds: np.ndarray) -> np.ndarray:
    return np.stack([evens, odds], axis=1).ravel()


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open ranges within each group, and return them sorted by group and start.

    Group IDs and offsets must be between 0 and 2**31.
    """
    group_prefix = group_ids.astype(np.int64) << 32
    packed_starts = np.sort(group_prefix + starts)
    packed_ends = np.sort(group_prefix + ends)
    is_range_start = np.ones(len(packed_starts), bool)
    is_range_start[1:] = packed_starts[1:] > packed_ends[:-1]
    packed_starts = packed_starts[is_range_start]
    packed_ends = packed_ends[np.roll(is_range_start, -1)]
    return packed_starts >> 32, packed_starts & 0xFFFFFFFF, packed_ends & 0xFFFFFFFF


def remove_byte_ranges(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from each text. The ranges must be disjoint and sorted."""
    data, offsets = flatten_bytes(texts)
    boundaries = np.concatenate(
        [
            [0],
            interleave(offsets[row_indices] + starts, offsets[row_indices] + ends),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_sizes = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    return binary_array(data[keep_mask], offsets - sizes_to_offsets(removed_sizes))
