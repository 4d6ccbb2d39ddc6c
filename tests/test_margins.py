"""Tests that vectorized batch scoring matches MLlib predictions."""

from __future__ import annotations

import re
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from arrival_stability.model.confidence import (
    PROBABILITY_COL,
    BoostingParams,
    ConfidenceModel,
)
from arrival_stability.model.margins import predict_probability
from arrival_stability.model.trees import with_feature_vector
from arrival_stability.session import create_small_df
from tests.test_boosting import make_synthetic_examples, predict_probabilities


def test_scores_match_mllib_without_calling_gbt_transform(spark):
    examples_df = make_synthetic_examples(spark, 2_000)
    model = ConfidenceModel.fit(examples_df, BoostingParams(trees=4))
    mllib_predictions_df = model.trees.transform(
        with_feature_vector(model.encoder.transform(examples_df))
    )
    expected = (
        mllib_predictions_df.orderBy("trip_id")
        .select(vector_to_array("probability")[1])
        .toArrow()[0]
        .to_numpy()
    )
    with mock.patch.object(
        GBTClassificationModel, "transform", side_effect=AssertionError
    ):
        assert predict_probabilities(model, examples_df) == pytest.approx(
            expected, abs=1e-14
        )
        assert model.score(examples_df.limit(0)).collect() == []
    for missing_value in ("NULL", "'NaN'"):
        with pytest.raises(SparkRuntimeException, match="z_hour_of_day is null or NaN"):
            model.score(
                examples_df.withColumn(
                    "hour_of_day", F.expr(f"double({missing_value})")
                )
            ).select(PROBABILITY_COL).collect()


@pytest.mark.parametrize("depth", [0, 12])
def test_scores_match_mllib_for_single_leaf_and_deep_trees_at_split_thresholds(
    spark, depth
):
    features = array_to_vector(F.array("tiny", "huge"))
    random_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "1e-9 * randn(1) AS tiny", "1e12 * randn(10) AS huge", "id"
    )
    train_df = random_df.select(
        features.alias("features"), F.expr("double(hash(id) > 0) AS label")
    )
    model = GBTClassifier(maxIter=2, maxDepth=depth, seed=1).fit(train_df)
    thresholds = set(map(float, re.findall(r"<= (\S+)\)", model.toDebugString)))
    values = [
        -np.inf,
        np.inf,
        *thresholds,
        *(np.nextafter(threshold, np.inf) for threshold in thresholds),
    ]
    boundary_df = create_small_df(
        spark,
        [(tiny, huge) for tiny in values for huge in values],
        "tiny double, huge double",
    )
    comparison_df = model.transform(
        boundary_df.withColumn("features", features)
    ).select(
        predict_probability(model, [F.col("tiny"), F.col("huge")]),
        vector_to_array("probability")[1],
    )
    actual, expected = (column.to_numpy() for column in comparison_df.toArrow().columns)
    assert actual == pytest.approx(expected, abs=1e-14)
