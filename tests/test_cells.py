"""Tests that packing examples into grid cells gives the same leaf assignments and sums as per-feature computation."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from arrival_stability.model import boosting, cells

BIN_COUNTS = (32, 32, 32, 2, 24, 7, 32, 32, 32)
NUM_ROWS = 3_000


def random_bins(rng: np.random.Generator, bin_counts: tuple[int, ...]) -> np.ndarray:
    return np.array([rng.integers(0, count, NUM_ROWS) for count in bin_counts])


def random_leaves(
    rng: np.random.Generator,
    bin_counts: tuple[int, ...],
    depth: int,
    path: cells.Path = (),
) -> dict:
    if len(path) == depth:
        return {path: rng.normal(scale=0.3)}
    feature = int(rng.choice(np.flatnonzero(np.array(bin_counts) > 1)))
    split_bin = int(rng.integers(bin_counts[feature] - 1))
    left, right = (
        random_leaves(rng, bin_counts, depth, (*path, (feature, split_bin, is_right)))
        for is_right in (False, True)
    )
    return left | right


def get_path_mask(path: cells.Path, bins: np.ndarray) -> np.ndarray:
    return np.all(
        [
            np.ones(NUM_ROWS),
            *(
                (bins[feature] > split_bin) == is_right
                for feature, split_bin, is_right in path
            ),
        ],
        axis=0,
    )


def test_nine_features_pack_into_three_grids_with_two_byte_indices():
    cell_indices = cells.compute_cell_indices(
        cells.build_grids(BIN_COUNTS), random_bins(np.random.default_rng(1), BIN_COUNTS)
    )
    assert (cell_indices.shape, cell_indices.itemsize) == ((3, NUM_ROWS), 2)


@pytest.mark.parametrize(
    "bin_counts", [BIN_COUNTS, (1, 2, 1), (300, 3, 1, 256), (16, 16)]
)
def test_margins_and_histograms_match_per_feature_computation_at_any_depth(bin_counts):
    rng = np.random.default_rng(2)
    grids = cells.build_grids(bin_counts)
    bins = random_bins(rng, bin_counts)
    signs = rng.choice([-1, 1], NUM_ROWS)
    initial_margins = rng.normal(size=NUM_ROWS)
    subsample_masks = rng.integers(0, 256, (2, NUM_ROWS), np.uint8)
    block = {
        "cells": cells.compute_cell_indices(grids, bins),
        "is_negative": signs < 0,
        "draws": subsample_masks,
        "margins": initial_margins,
    }
    trees = [random_leaves(rng, bin_counts, depth) for depth in (4, 0, 7, 1, 4)]
    margins = initial_margins + sum(
        leaf_value * get_path_mask(path, bins)
        for tree in trees
        for path, leaf_value in tree.items()
    )
    updated_block = boosting._advance_stage(
        grids, cells.encode_leaf_bitmasks(grids, trees), block
    )
    assert updated_block["margins"] == pytest.approx(margins, abs=1e-12)

    odds_factors = cells.encode_leaf_bitmasks(
        grids,
        [
            {path: np.exp(2 * leaf_value) for path, leaf_value in tree.items()}
            for tree in trees
        ],
    )
    paths = [(), *random_leaves(rng, bin_counts, 3)]
    [histograms] = boosting._compute_histograms(
        grids, len(trees), odds_factors, paths, [boosting._prepare_stage(block)]
    )
    residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
    for path, (counts, totals) in zip(paths, histograms, strict=True):
        row_mask, num_bins = (
            get_path_mask(path, bins) & (subsample_masks[0] >> len(trees) & 1 > 0),
            counts.shape[1],
        )
        assert counts.tolist() == [
            np.bincount(values[row_mask], None, num_bins).tolist() for values in bins
        ]
        expected = np.array(
            [
                np.bincount(values[row_mask], residuals[row_mask], num_bins)
                for values in bins
            ]
        )
        assert totals * boosting.FIXED_POINT_UNIT == pytest.approx(expected, abs=1e-10)


def test_histogram_sums_do_not_overflow_with_max_residuals_in_full_task():
    block_size = boosting.BLOCK_ROWS
    grids = cells.build_grids([2])
    block = {
        "cells": cells.compute_cell_indices(grids, np.zeros((1, block_size), int)),
        "is_negative": np.zeros(block_size, bool),
        "draws": np.full((1, block_size), 255, np.uint8),
        "odds": np.zeros(block_size),
    }
    partial_histograms = list(
        boosting._compute_histograms(
            grids, 1, [], [()], [block] * boosting.BLOCKS_PER_TASK
        )
    )
    count, total = np.sum(partial_histograms, axis=0, dtype=object)[0, :, 0, 0]
    assert (count, total * boosting.FIXED_POINT_UNIT) == (
        block_size * boosting.BLOCKS_PER_TASK,
        4 * count,
    )
