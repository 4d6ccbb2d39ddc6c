"""Near-duplicate thresholds and exact Jaccard similarity for passages."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from arrival_stability.llm import arrays


class SimilarityConfig(NamedTuple):
    """Settings for near-duplicate passage detection.

    Passages of at least `passage_words` words are near-duplicates if the Jaccard similarity of their shingles is at
    least `similarity`. Candidates must share `min_shared` of `hashes` min-hashes. With the defaults, this holds for
    every exact duplicate and for 99.3% of the passages right at the similarity threshold.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    min_shared: int = 2
    seed: int = 0

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.passage_words - self.shingle_words + 1


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return the Jaccard similarity of the next `width` values at each position of two equal-length sequences."""
    positions = np.arange(len(left))
    union = sliding_distinct_counts(
        arrays.interleave(left, right), positions.repeat(2), width, len(left)
    )
    sizes = sliding_distinct_counts(
        left, positions, width, len(left)
    ) + sliding_distinct_counts(right, positions, width, len(left))
    return (sizes - union) / union


def find_similar_spans(
    config: SimilarityConfig, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the first and last position of each maximal span over which two equal-length sequences are similar.

    A span covers at least `config.width` positions, and starts and ends where the sequences are equal.
    """
    is_match = left == right
    match_positions = np.flatnonzero(is_match)
    previous_separate = np.stack(
        [_previous_occurrences(left), _previous_occurrences(right)]
    )
    previous_combined = (
        np.ascontiguousarray(
            _previous_occurrences(arrays.interleave(left, right)).reshape(-1, 2).T
        )
        // 2
    )
    max_last = -1
    # Adding a matching value never lowers the similarity, so only the start of each run of matches needs checking.
    for first in np.flatnonzero(is_match & arrays.changes(is_match)):
        min_last = max(first + config.width - 1, max_last + 1)
        if min_last > match_positions[-1]:
            return
        sizes, union = (
            np.cumsum((previous[:, first:] < first).sum(axis=0))
            for previous in (previous_separate, previous_combined)
        )
        lasts = first + np.flatnonzero(
            is_match[first:] & ((sizes - union) / union >= config.similarity)
        )
        if lasts.max(initial=-1) >= min_last:
            max_last = lasts[-1]
            yield first, max_last


def _previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    previous = np.empty_like(order)
    previous[order] = np.where(arrays.changes(values[order]), -1, np.roll(order, 1))
    return previous


def sliding_distinct_counts(
    values: np.ndarray, positions: np.ndarray, width: int, length: int
) -> np.ndarray:
    """Count the distinct values in each sliding window.

    An occurrence is counted in the windows that contain it but not the previous occurrence of the same value.
    """
    order = np.argsort(values, kind="stable")
    sorted_positions = positions[order]
    after_previous = np.where(
        arrays.changes(values[order]), 0, np.roll(sorted_positions, 1) + 1
    )
    increments = np.bincount(
        np.maximum(after_previous, sorted_positions - width + 1), minlength=length + 1
    )
    return np.cumsum(
        increments - np.bincount(sorted_positions + 1, minlength=length + 1)
    )[:length]
