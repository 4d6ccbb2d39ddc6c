"""Compute a sequence packing plan from the histogram of piece lengths alone (based on Krell et al., 2021).

The histogram has one count per length up to `window`, so the planning cost does not grow with the corpus.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# Lengths are rounded up into this many size buckets for the least-squares problem.
NUM_SIZE_BUCKETS = 256
MAX_DEPTH = 4


class PackingPlan:
    """Maps pieces, ranked from 0 by descending length, to sequences.

    Each entry in `runs` is (first rank, first sequence, pieces per sequence) and applies up to the next run's rank.
    """

    def __init__(
        self, histogram: Mapping[int, int], window: int, depth: int = MAX_DEPTH
    ):
        self.runs: list[tuple[int, int, int]] = []
        self.sequences = 0
        self._window = window
        self._left = np.zeros(window + 1, np.int64)
        self._left[list(histogram)] = list(histogram.values())
        self._next_rank = self._left.sum() - np.cumsum(self._left)

        num_full = int(self._left[window])
        self._place(range(window, window - 1, -1), self._open(num_full), num_full, 1)
        self._pack_by_least_squares(depth)
        self._pack_residuals()
        self.runs.sort()

    def _open(self, num_sequences: int) -> int:
        self.sequences += num_sequences
        return self.sequences - num_sequences

    def _place(
        self, lengths: range, first_sequence: int, num_sequences: int, per_sequence: int
    ) -> None:
        """Assign the longest remaining pieces in a descending range of lengths to consecutive sequences."""
        num_needed = num_sequences * per_sequence
        if num_needed:
            longest = next(length for length in lengths if self._left[length])
            self.runs.append(
                (int(self._next_rank[longest]), first_sequence, per_sequence)
            )
        for length in lengths:
            num_assigned = min(num_needed, self._left[length])
            self._left[length] -= num_assigned
            self._next_rank[length] += num_assigned
            num_needed -= num_assigned

    def _pack_by_least_squares(self, depth: int) -> None:
        bucket_width = -(-self._window // NUM_SIZE_BUCKETS)
        num_buckets = self._window // bucket_width
        lengths = [
            range(size * bucket_width, max(size - 1, 0) * bucket_width, -1)
            for size in range(num_buckets + 1)
        ]

        def count_remaining(size: int) -> int:
            return int(self._left[lengths[size]].sum())

        strategies = np.array(
            list(enumerate_packing_strategies(num_buckets, depth, num_buckets))
        )
        repeat_counts = solve_repeat_counts(
            strategies,
            np.array([count_remaining(size) for size in range(num_buckets + 1)], float),
        )
        for index in np.argsort(-repeat_counts, kind="stable")[
            : np.count_nonzero(repeat_counts >= 0.5)
        ]:
            size_counts = Counter(size for size in strategies[index].tolist() if size)
            num_sequences = min(
                int(repeat_counts[index] + 0.5),
                *(
                    count_remaining(size) // per_sequence
                    for size, per_sequence in size_counts.items()
                ),
            )
            first_sequence = self._open(num_sequences)
            for size, per_sequence in size_counts.items():
                self._place(lengths[size], first_sequence, num_sequences, per_sequence)

    def _pack_residuals(self) -> None:
        """Pack the remaining pieces with best-fit decreasing on their exact lengths.

        Sequences with the same contents are handled as one block.
        """
        blocks: dict[int, list[tuple[int, int]]] = defaultdict(list)
        capacities: list[int] = []

        def add_block(capacity: int, first_sequence: int, count: int) -> None:
            if capacity and count:
                blocks[capacity].append((first_sequence, count))
                bisect.insort(capacities, capacity)

        for length in range(self._window, 0, -1):
            while remaining := int(self._left[length]):
                best_fit = bisect.bisect_left(capacities, length)
                capacity = (
                    capacities.pop(best_fit)
                    if best_fit < len(capacities)
                    else self._window
                )
                per_sequence = min(capacity // length, remaining)
                first_sequence, count = (
                    blocks[capacity].pop()
                    if capacity < self._window
                    else (
                        self._open(remaining // per_sequence),
                        remaining // per_sequence,
                    )
                )
                num_used = min(count, remaining // per_sequence)
                self._place(
                    range(length, length - 1, -1),
                    first_sequence,
                    num_used,
                    per_sequence,
                )
                add_block(capacity - per_sequence * length, first_sequence, num_used)
                add_block(capacity, first_sequence + num_used, count - num_used)


def enumerate_packing_strategies(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of `total` into `depth` non-increasing sizes up to `max_size`. Size 0 means no piece."""
    if depth == 1:
        yield (total,)
        return
    for size in range(min(total, max_size), -(-total // depth) - 1, -1):
        for rest in enumerate_packing_strategies(total - size, depth - 1, size):
            yield (size, *rest)


def solve_repeat_counts(strategies: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the strategy repeat counts that best fit the histogram, using non-negative least squares.

    Uses the Lawson-Hanson active-set method, which selects no more strategies than there are sizes, so rounding
    leaves few residual pieces. Each squared error is weighted by the piece size.
    """
    weights = np.sqrt(np.arange(len(histogram)) / len(histogram))
    target = weights * histogram
    tolerance = 1e-9 * max(target.max(), 1.0)
    sizes_by_slot = np.ascontiguousarray(strategies.T)
    active = np.zeros(0, int)
    counts = np.zeros(0)
    columns = np.zeros((0, len(histogram)))
    for _ in range(6 * len(histogram)):
        residual = weights * (target - counts @ columns)
        gains = sum(residual[sizes] for sizes in sizes_by_slot)
        best = gains.argmax()
        if gains[best] <= tolerance or best in active:
            break
        active = np.append(active, best)
        counts = np.append(counts, 0.0)
        columns = np.vstack(
            [columns, weights * np.bincount(strategies[best], minlength=len(histogram))]
        )
        while (
            trial := np.linalg.solve(columns @ columns.T, columns @ target)
        ).min() < 0:
            negative = np.flatnonzero(trial < 0)
            steps = counts[negative] / (counts[negative] - trial[negative])
            keep_mask = np.arange(len(active)) != negative[steps.argmin()]
            active = active[keep_mask]
            counts = (counts + steps.min() * (trial - counts))[keep_mask]
            columns = columns[keep_mask]
        counts = trial
    repeat_counts = np.zeros(len(strategies))
    repeat_counts[active] = counts
    return repeat_counts
