"""Tokenize a batch of texts into words, represented as byte offsets and 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrival_stability.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    expand_runs,
    flatten_bytes,
    mix64,
)

# Byte translation tables that lowercase A-Z and map every separator to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if bytes([code]).isspace() else code for code in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    code if code > 127 or bytes([code]).isalnum() else 32 for code in range(256)
).lower()

# Masks for the lowest 0 to 8 bytes of a 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSequence:
    """The words of a batch of texts, flattened into one sequence.

    Text `i` spans the word indices from `bounds[i]` to `bounds[i + 1]`. `starts`, `ends` and `text_starts` are byte
    offsets from the start of the first text.
    """

    def __init__(self, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE):
        data, self.text_starts = flatten_bytes(texts)
        self.data = np.frombuffer(data.tobytes().translate(split_table), np.uint8)
        is_word_byte = self.data != 32
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def shingles(self, length: int) -> np.ndarray:
        """Hash the `length`-word shingle starting at each word. Shingles that run past their text's end are invalid."""
        word_hashes = np.concatenate([self.hashes(), np.zeros(length, np.uint64)])
        shingles = np.zeros(len(self.starts), np.uint64)
        for offset in range(length):
            shingles *= GOLDEN_RATIO_64
            shingles += word_hashes[offset : offset + len(shingles)]
        return shingles


def split_normalized_words(texts: pa.Array) -> WordSequence:
    """Split texts into lowercase words, treating ASCII punctuation as separators."""
    return WordSequence(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        uint64_windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)

    long_ranges = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_ranges] - 1) // 8
    run_indices, chunk_indices = expand_runs(extra_chunk_counts)
    range_indices = long_ranges[run_indices]
    offsets = 8 * (chunk_indices + 1)
    chunks = (
        uint64_windows[starts[range_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[range_indices] - offsets, 8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        mix64(mix64(chunks) + offsets.astype(np.uint64)),
        sizes_to_offsets(extra_chunk_counts)[:-1],
    )
    return hashes
