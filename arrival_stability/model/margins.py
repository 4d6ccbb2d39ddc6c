"""Vectorized batch scoring for gradient-boosted trees.

MLlib traverses every tree for every example. Here each split is a single comparison over a whole batch.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# A tree's nodes in preorder, and its weighted leaf predictions in the same order.
# A split node is (feature, threshold), and a leaf is `None`.
FlatTree = tuple[list[tuple[int, float] | None], np.ndarray]


def predict_probability(
    model: GBTClassificationModel, features: list[Column]
) -> Column:
    """Return the predicted probability of label 1. Features must be doubles that the model treats as continuous."""
    trees = _parse_trees(model)

    def margin(batch: pa.Array) -> pa.Array:
        return pa.array(
            _predict_margins(
                trees, batch.flatten().to_numpy().reshape(len(batch), -1).T.copy()
            )
        )

    return 1 - 1 / (1 + F.exp(2 * F.arrow_udf(margin, "double")(F.array(*features))))


def _parse_trees(model: GBTClassificationModel) -> list[FlatTree]:
    """Parse the trees from `toDebugString`, which is Python's only access to the nodes and has full precision."""
    trees = []
    for text, weight in zip(
        model.toDebugString.split("\n  Tree ")[1:], model.treeWeights, strict=True
    ):
        matches = _NODE_PATTERN.findall(text)
        nodes = [
            (int(feature), float(threshold)) if feature else None
            for feature, threshold, _ in matches
        ]
        leaf_values = np.array(
            [float(prediction) * weight for *_, prediction in matches if prediction]
        )
        if len(nodes) != 2 * len(leaf_values) - 1:
            raise ValueError("Only trees that split at thresholds can be scored.")
        trees.append((nodes, leaf_values))
    return trees


def _predict_margins(trees: list[FlatTree], features: np.ndarray) -> np.ndarray:
    """Sum leaf values over all trees, evaluating bottom-up: each split selects its left or right subtree's leaf."""

    @cache
    def goes_right(feature: int, threshold: float) -> np.ndarray:
        return (features[feature] > threshold).view(np.uint8)

    margins = np.zeros(features.shape[1])
    for nodes, leaf_values in trees:
        leaf_indices = list(
            np.arange(len(leaf_values), dtype=np.min_scalar_type(len(leaf_values)))
        )
        stack = []
        for split in reversed(nodes):
            if split is None:
                stack.append(leaf_indices.pop())
            else:
                left, right = stack.pop(), stack.pop()
                stack.append(left + goes_right(*split) * (right - left))
        margins += leaf_values.take(stack.pop())
    return margins
