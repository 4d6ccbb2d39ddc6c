"""Histogram-based training of a `GBTClassifier` on large datasets.

MLlib visits one object per example at each level of each tree, and caches new objects for every tree. Here the
examples are binned once into blocks of arrays, which are partitioned evenly across the cores. Each level is then one
job that sums the residuals by feature and bin. Thresholds and subsamples match MLlib's, and so do the resulting trees,
except that rounding may break a tie between two equally good splits differently.
"""

from __future__ import annotations

import json
import math
import pickle
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrival_stability.model.cells import (
    Grid,
    Path,
    LeafBitmasks,
    sum_by_feature_bin,
    cell_count,
    compute_cell_indices,
    build_grids,
    build_leaf_lookup_tables,
    lookup_leaf_values,
    encode_leaf_bitmasks,
    find_rows_on_path,
)
from arrival_stability.model.trees import assemble_training_vectors
from arrival_stability.session import new_scratch_path, create_small_df

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this many rows, Python task startup takes longer than training directly with MLlib.
MIN_ROWS_FOR_BLOCKS = 500_000
# MLlib samples this many rows to find split thresholds, or the square of the number of bins if that is larger.
THRESHOLD_SAMPLE_ROWS = 10_000
BLOCK_ROWS = 2**17
BLOCKS_PER_TASK = 32
# Sums are accumulated as integer multiples of this unit, so they do not depend on how the blocks are partitioned.
FIXED_POINT_UNIT = 2.0**-40
# A task flushes and resets its sums before another block could overflow them.
MAX_TASK_SUM = 2**62
# The blocks are rewritten after each stage of trees. A one-byte mask marks which of a stage's trees sampled an example.
TREES_PER_STAGE = 8
WORD_BITS = 64
STAGES_PER_CHECKPOINT = 10

_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,
        leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>
"""

# The last axis of each array indexes examples: `cells` (per grid), `draws` (per stage), `is_negative` and `margins`.
Block = dict[str, np.ndarray]


@dataclass
class Node:
    """A tree node with its example count and residual sum. Bins up to `last_bin` go to `left`, others to `left` + 1."""

    count: float = 0
    total: float = 0
    path: Path = ()
    gain: float = -1.0
    feature: int = -1
    last_bin: int = -1
    left: int = -1


Tree = list[Node]


def fit_boosted_trees(
    learner: GBTClassifier, training_df: DataFrame
) -> GBTClassificationModel:
    """Fit a model on all rows returned by `prepare_training_data`.

    Uses the learner's number of trees, maximum depth, number of bins, step size, subsampling rate and seed.
    """
    num_rows = training_df.count()
    if num_rows < MIN_ROWS_FOR_BLOCKS:
        return learner.fit(assemble_training_vectors(training_df))
    thresholds = _thresholds(learner, training_df.drop("label"), num_rows)
    grids = build_grids([len(bounds) + 1 for bounds in thresholds])
    blocks = _build_blocks(learner, training_df, num_rows, thresholds, grids)
    weights = [1.0] + [learner.getStepSize()] * (learner.getMaxIter() - 1)
    trees = _fit_trees(blocks, grids, weights, learner.getMaxDepth())
    return _to_mllib_model(
        training_df.sparkSession, learner, trees, weights, thresholds
    )


def _thresholds(
    learner: GBTClassifier, features: DataFrame, num_rows: int
) -> list[list[float]]:
    """Compute MLlib's candidate splits for each feature in one pass. Only the JVM sampler reproduces MLlib's sample."""
    spark = features.sparkSession
    bin_count = min(learner.getMaxBins(), num_rows)
    fraction = min(max(bin_count**2, THRESHOLD_SAMPLE_ROWS) / num_rows, 1.0)
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        learner.getSeed()
    ).nextInt()
    sampled_rdd = features._jdf.javaRDD().sample(False, fraction, seed)
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, features._jdf.schema()), spark
    ).toArrow()
    return [
        _compute_bin_boundaries(column.to_numpy(), fraction * num_rows, bin_count)
        for column in sample.columns
    ]


def _compute_bin_boundaries(
    sample: np.ndarray, expected_size: float, bin_count: int
) -> list[float]:
    """Compute approximately equal-frequency bin boundaries. Any shortfall from `expected_size` counts as zeros."""
    value_counts = Counter(sample[sample != 0].tolist())
    if (
        expected_size - value_counts.total()
        > 100 * sys.float_info.epsilon * value_counts.total()
    ):
        value_counts[0.0] = expected_size - value_counts.total()
    bounds = []
    cumulative_count = 0.0
    stride = expected_size / bin_count
    target_count = stride
    for lower, upper in pairwise(sorted(value_counts)):
        cumulative_count += value_counts[lower]
        if len(value_counts) <= bin_count or abs(cumulative_count - target_count) < abs(
            cumulative_count + value_counts[upper] - target_count
        ):
            bounds.append((lower + upper) / 2)
            target_count += stride
    return bounds


def _build_blocks(
    learner: GBTClassifier,
    training_df: DataFrame,
    num_rows: int,
    thresholds: list[list[float]],
    grids: list[Grid],
) -> RDD[Block]:
    """Pack the examples into blocks, partitioned so that each core gets the same number of tasks."""
    num_partitions = training_df.rdd.getNumPartitions()
    num_cores = training_df.sparkSession.sparkContext.defaultParallelism
    blocks_per_partition = math.ceil(num_rows / num_partitions / BLOCK_ROWS)
    num_tasks = min(
        num_partitions * blocks_per_partition,
        num_cores
        * math.ceil(
            num_partitions * blocks_per_partition / BLOCKS_PER_TASK / num_cores
        ),
    )
    examples = _with_subsample_masks(
        learner, training_df.select(F.array(*training_df.columns).alias("values"))
    )
    packed = examples.mapInArrow(
        partial(_pack_blocks, thresholds, grids, blocks_per_partition),
        "number long, block binary",
    )
    return packed.rdd.partitionBy(num_tasks, int).values().map(pickle.loads)


def _with_subsample_masks(learner: GBTClassifier, examples: DataFrame) -> DataFrame:
    """Add `draws`: 64-bit masks with one bit per tree, lowest first, set if the example is in that tree's subsample.

    Transferring a value to Python costs far more than generating it, so the bits are packed in the JVM first.
    """
    flag_names = [f"draw_{i}" for i in range(max(learner.getMaxIter(), 1))]
    seed = learner.getSeed() + 1
    flags = (
        f"rand({seed + i}L) < {learner.getSubsamplingRate()}D AS {name}"
        for i, name in enumerate(flag_names)
    )
    bits = [
        f"shiftleft(bigint({name}), {i % WORD_BITS})"
        for i, name in enumerate(flag_names)
    ]
    masks = (
        " | ".join(bits[i : i + WORD_BITS]) for i in range(0, len(bits), WORD_BITS)
    )
    return examples.selectExpr("*", *flags).selectExpr(
        *examples.columns, f"array({', '.join(masks)}) AS draws"
    )


def _pack_blocks(
    thresholds: list[list[float]],
    grids: list[Grid],
    parts: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    binned_batches = []
    for batch in batches:
        values, masks = (
            column.flatten().to_numpy().reshape(len(batch), -1)
            for column in batch.columns
        )
        cells = compute_cell_indices(
            grids, list(map(np.searchsorted, thresholds, values.T))
        )
        binned_batches.append(
            (cells, values[:, -1] == 0, masks.astype("<i8").view(np.uint8).T.copy())
        )
    blocks = zip(
        *(
            np.array_split(np.concatenate(arrays, axis=-1), parts, axis=-1)
            for arrays in zip(*binned_batches)
        )
    )
    for block_id, arrays in enumerate(blocks, TaskContext.get().partitionId() * parts):
        cells, is_negative, subsample_masks = _sort_by_cell(*arrays)
        block = {
            "cells": cells,
            "is_negative": is_negative,
            "draws": subsample_masks,
            "margins": np.zeros(len(is_negative)),
        }
        yield pa.record_batch({"number": [block_id], "block": [pickle.dumps(block)]})


def _sort_by_cell(cells: np.ndarray, *other_arrays: np.ndarray) -> list[np.ndarray]:
    """Sort a block's arrays by cell index in the first grid, so each level accesses that grid's tables sequentially."""
    order = np.argsort(cells[0], kind="stable")
    return [array.take(order, axis=-1) for array in (cells, *other_arrays)]


def _fit_trees(
    blocks: RDD[Block], grids: list[Grid], weights: list[float], depth: int
) -> list[Tree]:
    """Fit one tree per weight. Each level reads a cached copy of the blocks without later stages' subsample masks."""
    trees, cached_rdds = [], []
    try:
        for stage in range(math.ceil(len(weights) / TREES_PER_STAGE)):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if stage and stage % STAGES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            stage_blocks = blocks.map(_prepare_stage).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
            cached_rdds.append(stage_blocks)
            margin_updates, odds_factors = [], []
            for weight in weights[len(trees) : len(trees) + TREES_PER_STAGE]:
                tree = _grow(
                    stage_blocks,
                    partial(
                        _compute_histograms,
                        grids,
                        len(trees),
                        encode_leaf_bitmasks(grids, odds_factors),
                    ),
                    depth,
                )
                margin_updates.append(
                    {
                        node.path: node.total / node.count * weight
                        for node in tree
                        if node.left < 0
                    }
                )
                odds_factors.append(
                    {
                        path: math.exp(2 * update)
                        for path, update in margin_updates[-1].items()
                    }
                )
                trees.append(tree)
                while cached_rdds[0] is not blocks:
                    cached_rdds.pop(0).unpersist()
            blocks = blocks.map(
                partial(
                    _advance_stage, grids, encode_leaf_bitmasks(grids, margin_updates)
                )
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _grow(blocks: RDD[Block], histograms: partial, depth: int) -> Tree:
    """Grow a tree with one Spark job per level.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the larger is derived from the parent.
    """
    tree = [Node()]

    def aggregate_histograms(node_ids: list[int]) -> np.ndarray:
        partial_sums = blocks.mapPartitions(
            partial(histograms, [tree[node_id].path for node_id in node_ids])
        ).collect()
        return np.sum(partial_sums, axis=0, dtype=object)

    level_sums = {0: aggregate_histograms([0])[0]}
    count, total = level_sums[0][:, 0].sum(axis=1)
    tree[0] = Node(count, total * FIXED_POINT_UNIT)
    for remaining_levels in reversed(range(depth)):
        parents = [
            node_id
            for node_id, sums in level_sums.items()
            if _try_split_node(tree, tree[node_id], sums)
        ]
        if not (parents and remaining_levels):
            break
        siblings = [
            sorted(
                (tree[node_id].left, tree[node_id].left + 1),
                key=lambda child: tree[child].count,
            )
            for node_id in parents
        ]
        parent_sums, level_sums = level_sums, {}
        for parent, (smaller, larger), sums in zip(
            parents,
            siblings,
            aggregate_histograms([smaller for smaller, _ in siblings]),
        ):
            level_sums |= {smaller: sums, larger: parent_sums[parent] - sums}
    return tree


def _try_split_node(tree: Tree, node: Node, sums: np.ndarray) -> bool:
    """Apply the split that most reduces residual variance, taking the first on ties. Return False if none does."""
    counts, totals = sums.astype(float)
    left = np.cumsum(
        [counts, np.where(counts > 0, totals * FIXED_POINT_UNIT, 0)], axis=2
    )
    right = left[:, :, -1:] - left
    mean_diffs = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * (mean_diffs / node.count) ** 2
    if gains.max() < sys.float_info.epsilon:
        return False
    feature, last_bin = np.argwhere(gains >= gains.max() * (1 - 1e-10))[0].tolist()
    node.gain, node.feature, node.last_bin, node.left = (
        float(gains[feature, last_bin]),
        feature,
        last_bin,
        len(tree),
    )
    for child_stats, goes_right in ((left, False), (right, True)):
        tree.append(
            Node(
                *child_stats[:, feature, last_bin].tolist(),
                (*node.path, (feature, last_bin, goes_right)),
            )
        )
    return True


def _prepare_stage(block: Block) -> Block:
    """Keep only this stage's subsample mask, and convert the margins to the `odds` of label 1.

    Trees update the odds by multiplication, which avoids computing an exponential at each level.
    """
    shared_arrays = {name: block[name] for name in ("cells", "is_negative")}
    return shared_arrays | {
        "draws": block["draws"][:1],
        "odds": np.exp(2 * block["margins"]),
    }


def _advance_stage(grids: list[Grid], steps: list[LeafBitmasks], block: Block) -> Block:
    margins = sum(
        lookup_leaf_values(build_leaf_lookup_tables(grids, steps, 0.0), block["cells"]),
        block["margins"],
    )
    return block | {"margins": margins, "draws": block["draws"][1:]}


def _compute_histograms(
    grids: list[Grid],
    tree_no: int,
    factors: list[LeafBitmasks],
    paths: list[Path],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield the count and log-loss residual sum of the sampled examples for each path, by feature and bin."""
    tables = build_leaf_lookup_tables(grids, factors, 1.0)
    bin_counts = [size for grid in grids for size in grid.values()]
    # The first tree fits the labels as -1 and 1, which is half the gradient at a margin of zero.
    scale = (4 if tree_no else 2) / FIXED_POINT_UNIT
    sums = np.zeros((len(paths), 2, len(bin_counts), max(bin_counts)), np.int64)
    for block in blocks:
        block_sums = np.zeros(sums[:, 0].shape, complex)
        is_sampled = block["draws"][0] & (1 << tree_no % TREES_PER_STAGE) > 0
        for histograms, path in zip(block_sums, paths):
            rows = find_rows_on_path(grids, block["cells"], path, is_sampled)
            for grid, cell_sums in zip(
                grids, _sum_residuals_by_cell(grids, tables, block, rows)
            ):
                for feature, histogram in sum_by_feature_bin(grid, cell_sums):
                    histograms[feature, : len(histogram)] = histogram
        if np.abs(sums).max() > MAX_TASK_SUM:
            yield sums
            sums = np.zeros_like(sums)
        sums += np.rint(
            np.stack([block_sums.imag, block_sums.real * scale], axis=1)
        ).astype(np.int64)
    yield sums


def _sum_residuals_by_cell(
    grids: list[Grid], tables: list[tuple], block: Block, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each grid's per-cell residual sums (label minus probability), with row counts as the imaginary part."""
    cells = [cell_indices.take(rows).astype(np.intp) for cell_indices in block["cells"]]
    odds = block["odds"].take(rows)
    for factor in lookup_leaf_values(tables, cells):
        odds *= factor
    odds += 1
    row_stats = np.full(len(rows), 1j)
    np.subtract(
        np.reciprocal(odds, out=odds),
        block["is_negative"].take(rows),
        out=row_stats.real,
    )
    for grid, cell_indices in zip(grids, cells):
        cell_sums = np.zeros(cell_count(grid), complex)
        np.add.at(cell_sums, cell_indices, row_stats)
        yield cell_sums


def _to_mllib_model(
    spark: SparkSession,
    learner: GBTClassifier,
    trees: list[Tree],
    weights: list[float],
    thresholds: list[list[float]],
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model by writing them in its persistence format and loading the result.

    Node impurities are left as NaN, since neither predictions nor feature importances need them.
    """

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            base_fields
            | {"uid": learner.uid, "paramMap": params, "defaultParamMap": {}}
            | extra_fields
        )

    def serialize_node(node_id: int, node: Node) -> tuple:
        right, bounds = (
            (node.left + 1, [thresholds[node.feature][node.last_bin]])
            if node.left >= 0
            else (-1, [])
        )
        statistics = (
            node.total / node.count,
            math.nan,
            [node.count, node.total, math.nan],
            int(node.count),
            node.gain,
        )
        return node_id, *statistics, node.left, right, (node.feature, bounds, -1)

    params = {param.name: value for param, value in learner.extractParamMap().items()}
    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, serialize_node(node_id, node))
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    path = new_scratch_path(spark, "trees")
    create_small_df(spark, [(model_metadata,)], "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )
    create_small_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    create_small_df(spark, node_rows, _NODE_SCHEMA).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)
