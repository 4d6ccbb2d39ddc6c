"""Pack groups of binned features into flat cell indices of multidimensional grids.

A task then needs one lookup and one histogram update per example and grid, instead of one per split and feature.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A grid's histograms should fit in the CPU cache.
MAX_CELLS = 2**15
# A 64-bit word has one bit per leaf, in four lanes. A lane holds leaves of a single tree, so at most one is reached.
LANE_LEAVES, WORD_LANES = 16, 4

# Maps each feature in a grid to its bin count, rounded up to a power of two. The last feature varies fastest.
Grid = dict[int, int]
# The splits from the root to a node, each as (feature, last bin of the left child, whether the path goes right).
Path = tuple[tuple[int, int, bool], ...]
# A bitmask of the reachable leaves for each feature and bin, and the leaf values of each lane.
LeafBitmasks = tuple[dict[int, np.ndarray], list[np.ndarray]]


def build_grids(bin_counts: Sequence[int]) -> list[Grid]:
    """Greedily assign features, largest first, to a small number of similarly sized grids."""
    sizes = [1 << (bins - 1).bit_length() for bins in bin_counts]
    for grid_count in count(1):
        grids = [{} for _ in range(grid_count)]
        for feature, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
            min(grids, key=cell_count)[feature] = size
        if max(map(cell_count, grids)) <= max(MAX_CELLS, *sizes):
            return grids


def cell_count(grid: Grid) -> int:
    return math.prod(grid.values())


def compute_cell_indices(grids: list[Grid], bins: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each example's cell index in each grid from its per-feature bin indices."""
    cells = [
        np.ravel_multi_index([bins[feature] for feature in grid], list(grid.values()))
        for grid in grids
    ]
    return np.array(cells, np.min_scalar_type(max(map(cell_count, grids))))


def find_rows_on_path(
    grids: list[Grid], cells: np.ndarray, path: Path, row_mask: np.ndarray
) -> np.ndarray:
    """Return the indices of the rows selected by `row_mask` that satisfy every split on the path."""
    for grid, cell_indices in zip(grids, cells):
        span = cell_count(grid)
        for feature, size in grid.items():
            for _, last_bin, goes_right in (
                split for split in path if split[0] == feature
            ):
                compare = np.greater_equal if goes_right else np.less
                row_mask = row_mask & compare(
                    cell_indices & (span - 1), (last_bin + 1) * span // size
                )
            span //= size
    return np.flatnonzero(row_mask)


def encode_leaf_bitmasks(
    grids: list[Grid], trees: list[dict[Path, float]]
) -> list[LeafBitmasks]:
    """Encode trees, given as mappings of leaf path to value, as bitmasks compact enough to send to tasks."""
    lanes = [
        list(tree.items())[i : i + LANE_LEAVES]
        for tree in trees
        for i in range(0, len(tree), LANE_LEAVES)
    ]
    return [
        _encode_lanes(grids, lanes[i : i + WORD_LANES])
        for i in range(0, len(lanes), WORD_LANES)
    ]


def _encode_lanes(
    grids: list[Grid], lanes: list[list[tuple[Path, float]]]
) -> LeafBitmasks:
    paths = {
        i * LANE_LEAVES + offset: path
        for i, lane in enumerate(lanes)
        for offset, (path, _) in enumerate(lane)
    }
    all_leaves_mask = sum(1 << bit for bit in paths)
    masks = {
        feature: np.full(size, all_leaves_mask, "<u8")
        for grid in grids
        for feature, size in grid.items()
    }
    for bit, path in paths.items():
        for feature, last_bin, goes_right in path:
            excluded_bins = (
                slice(last_bin + 1) if goes_right else slice(last_bin + 1, None)
            )
            masks[feature][excluded_bins] &= ~np.uint64(1 << bit)
    return masks, [np.array([value for _, value in lane]) for lane in lanes]


def build_leaf_lookup_tables(
    grids: list[Grid], bitmasks: list[LeafBitmasks], default_value: float
) -> list[tuple]:
    """Build each word's lookup tables: reachable leaves by grid cell, and each lane's values by leaf bit."""
    tables = []
    for masks, lanes in bitmasks:
        cell_masks = [
            reduce(np.bitwise_and.outer, (masks[feature] for feature in grid)).ravel()
            for grid in grids
        ]
        values_by_bit = np.empty((len(lanes), 2 ** (LANE_LEAVES - 1) + 1))
        values_by_bit[:, 0] = default_value
        for table, values in zip(values_by_bit, lanes):
            table[1 << np.arange(len(values))] = values
        tables.append((cell_masks, values_by_bit))
    return tables


def lookup_leaf_values(
    tables: list[tuple], cells: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """For each lane, yield each example's leaf value, or the tables' default if its leaf is not in that lane."""
    for cell_masks, values_by_bit in tables:
        leaf_bits = reduce(np.bitwise_and, map(np.take, cell_masks, cells))
        yield from map(
            np.take, values_by_bit, leaf_bits.view("<u2").reshape(-1, WORD_LANES).T
        )


def sum_by_feature_bin(
    grid: Grid, histogram: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each feature in the grid with its per-bin marginal sums of the cell histogram."""
    for feature, size in grid.items():
        table = histogram.reshape(size, -1)
        yield feature, table.sum(axis=1)
        histogram = table.sum(axis=0)
