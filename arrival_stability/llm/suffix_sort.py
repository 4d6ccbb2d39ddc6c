"""Sparse suffix array construction using hash-based comparisons.

The longest common prefix (LCP) of two suffixes is found by binary search over their polynomial prefix hashes, and the
next symbol determines their order. A comparison therefore takes logarithmic time however long the LCP is. Merge sort
vectorizes the comparisons of each level. The result is verified against the actual bytes, and the sort is retried
after a hash collision.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from arrival_stability.llm.arrays import changes, expand_runs, generate_salts

# The largest prime below 2**32.
MODULUS = 4_294_967_291
MAX_ATTEMPTS = 200


class Suffixes:
    """Suffixes of `data`, each truncated to its given length. Symbols are byte values plus one; 0 is the terminator."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._sizes = lengths
        self._width = int(lengths.max(initial=0)) + 1
        padded = np.concatenate([data, np.zeros(self._width, np.uint8)])
        self._symbols = (
            sliding_window_view(padded, self._width)[starts].astype(np.uint16) + 1
        )
        self._symbols *= np.arange(self._width) < lengths[:, None]
        self._hashes = np.zeros(self._symbols.shape, np.uint64)

    def sort(
        self, groups: np.ndarray, modulus: int = MODULUS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes within each run of equal `groups`, and return the sort order and the LCP array.

        Each LCP is relative to the previous suffix, and is -1 for the first suffix of a group. The sort is stable.
        """
        is_group_start = changes(groups)
        non_first = np.flatnonzero(~is_group_start)
        for attempt in range(MAX_ATTEMPTS):
            self._hash_prefixes(int(generate_salts(1, attempt)[0]) % modulus, modulus)
            order = self._mergesort(
                np.diff(np.flatnonzero(np.append(is_group_start, True)))
            )
            lcp = np.full(len(order), -1)
            lcp[non_first] = self._common_extensions(
                order[non_first - 1], order[non_first]
            )
            if self._holds(order[non_first - 1], order[non_first], lcp[non_first]):
                return order, lcp
        raise RuntimeError(f"Prefix hashes collided under {MAX_ATTEMPTS} bases.")

    def _hash_prefixes(self, base: int, modulus: int) -> None:
        """Store the hash of the first `n` symbols in column `n`. The sums fit in 64 bits, so no modulo is needed."""
        powers = np.array(
            [pow(base, exponent, modulus) for exponent in range(self._width - 1)],
            np.uint64,
        )
        np.multiply(self._symbols[:, :-1], powers, out=self._hashes[:, 1:])
        np.cumsum(self._hashes, axis=1, out=self._hashes)

    def _common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = self._hashes.ravel()
        max_lcp = np.minimum(self._sizes[left], self._sizes[right])
        left_offsets = left * self._width
        right_offsets = right * self._width
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range((self._width - 1).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            lcp = np.where(
                hashes[left_offsets + candidate] == hashes[right_offsets + candidate],
                candidate,
                lcp,
            )
        return lcp

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self._common_extensions(left, right)
        left_symbols = self._symbols[left, lcp]
        right_symbols = self._symbols[right, lcp]
        return np.where(
            left_symbols == right_symbols, left < right, left_symbols < right_symbols
        )

    def _mergesort(self, group_sizes: np.ndarray) -> np.ndarray:
        """Sort each group with a bottom-up merge sort.

        Each suffix in a right run is placed by binary search in the left run, whose suffixes then fill the gaps.
        """
        _, positions = expand_runs(group_sizes)
        order = np.arange(len(positions))
        for level in range(int(positions.max(initial=0)).bit_length()):
            run_size = 1 << level
            is_right = positions & run_size > 0
            right = np.flatnonzero(is_right)
            left_start = right - positions[right] % (2 * run_size)
            num_preceding = np.zeros(len(right), np.int64)
            for step in [run_size >> shift for shift in range(1, level + 1)] + [1]:
                num_preceding += step * self._precedes(
                    order[left_start + num_preceding + step - 1], order[right]
                )
            # The running maximum keeps targets distinct if a hash collision broke a search. Otherwise it is a no-op.
            targets = (
                np.maximum.accumulate(left_start + num_preceding)
                + positions[right] % run_size
            )
            is_free = np.ones(len(order), bool)
            is_free[targets] = False
            order[targets], order[is_free] = order[right], order[~is_right]
        return order

    def _holds(self, lower: np.ndarray, upper: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the actual bytes that adjacent suffixes have the given LCP and are in ascending order."""
        is_mismatch = self._symbols[lower] != self._symbols[upper]
        is_mismatch[np.arange(len(lower)), self._sizes[lower]] = True
        is_ascending = self._symbols[lower, lcp] <= self._symbols[upper, lcp]
        return bool(
            np.array_equal(is_mismatch.argmax(axis=1), lcp) and is_ascending.all()
        )
