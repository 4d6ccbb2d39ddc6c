"""Trees that are fitted on blocks of examples are those of MLlib."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from arrival_stability.model import boosting
from arrival_stability.model.confidence import (
    PROBABILITY_COL,
    BoostingParams,
    ConfidenceModel,
)
from arrival_stability.model.examples import LABEL_COL
from arrival_stability.model.features import FeatureEncoder
from arrival_stability.queries import models, streams
from arrival_stability.session import materialize, new_scratch_path
from arrival_stability.tables import RAW
from tests.builders import at, make_snapshot, write_tables

BOOSTING_CONFIG = BoostingParams(trees=18)
TRAINING_QUERIES = [
    models.batch_shift_scoring,
    models.shift_model_train,
    models.shift_model_evaluation,
    streams.stream_shift_scoring,
    models.shift_feature_importance,
    models.shift_model_forward_test,
    models.route_model_scores,
]


def make_synthetic_examples(spark, count: int):
    """Random features, one of them constant and one with a far outlier, and a noisy label that depends on some."""
    rows = spark.range(0, count, 1, 4).selectExpr(
        "string(id % 97) AS stop_id",
        "string(id) AS trip_id",
        "string(id % 11) AS route_short_name",
        "int(id % 7) AS snapshot_number",
        "60 * rand(100) AS time_to_departure_minutes",
        "randn(200) AS current_offset_minutes",
        "if(id = 5, 1e13, floor(60 * rand(300))) AS minutes_till_departure",
        "int(rand(400) < 0.8) AS is_real_time_flag",
        "int(id % 24) AS hour_of_day",
        "3 AS day_of_week",
    )
    risk = "time_to_departure_minutes / 30 + current_offset_minutes * is_real_time_flag + minutes_till_departure / 30"
    return materialize(
        rows.selectExpr("*", f"int({risk} + 3 * randn(500) > 2) AS {LABEL_COL}")
    )


def predict_probabilities(model: ConfidenceModel, rows) -> np.ndarray:
    return (
        model.score(rows)
        .orderBy("trip_id")
        .select(PROBABILITY_COL)
        .toArrow()[0]
        .to_numpy()
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_examples(spark, 25_000)


@pytest.fixture(scope="module")
def by_mllib(rows) -> ConfidenceModel:
    return ConfidenceModel.fit(rows, BOOSTING_CONFIG)


@pytest.fixture(scope="module")
def in_blocks(rows) -> ConfidenceModel:
    with mock.patch.multiple(
        boosting, MIN_ROWS_FOR_BLOCKS=0, BLOCK_ROWS=2_000, STAGES_PER_CHECKPOINT=2
    ):
        return ConfidenceModel.fit(rows, BOOSTING_CONFIG)


def test_many_examples_are_all_learned_from_without_a_pass_over_objects_for_each_level(
    spark,
):
    with mock.patch.object(GBTClassifier, "fit", side_effect=AssertionError):
        model = ConfidenceModel.fit(
            make_synthetic_examples(spark, 500_000),
            BoostingParams(trees=2, subsample=1.0),
        )
    path = new_scratch_path(spark, "model")
    model.save(path)
    roots = spark.read.parquet(f"{path}/trees/data").filter("nodeData.id = 0")
    assert roots.select("nodeData.rawCount").collect() == [(500_000,)] * 2


def test_blocks_give_the_probabilities_of_mllib(rows, by_mllib, in_blocks):
    assert in_blocks.trees.treeWeights == by_mllib.trees.treeWeights
    assert (
        np.abs(
            predict_probabilities(in_blocks, rows)
            - predict_probabilities(by_mllib, rows)
        ).max()
        < 1e-10
    )


@pytest.mark.parametrize("query", TRAINING_QUERIES)
def test_a_query_with_enough_examples_fits_them_in_blocks(spark, tmp_path, query):
    polls = [
        make_snapshot(
            at(f"11:{n:02}", day),
            at(f"12:{n // 5:02}", day),
            trip_id=f"{day}-{trip}",
            minutestilldeparture=5.0,
        )
        for day in (2, 9)
        for trip in range(2)
        for n in range(40)
    ]
    stopped = mock.Mock(side_effect=InterruptedError)
    with mock.patch.multiple(
        boosting, MIN_ROWS_FOR_BLOCKS=50, _thresholds=stopped
    ), pytest.raises(InterruptedError):
        query(spark, write_tables(tmp_path, {RAW: polls}))


@pytest.mark.parametrize(("count", "seed"), [(900, 42), (60_000, 42), (60_000, 7)])
def test_one_pass_finds_the_thresholds_of_mllib_for_all_features(spark, count, seed):
    shapes = (
        "randn(1) AS spread",
        "double(floor(200 * pow(rand(20), 4))) AS often_zero",
        "id % 5 - 1.5D AS few",
    )
    features = materialize(spark.range(0, count, 1, 3).selectExpr(*shapes))
    group = f"thresholds-{count}-{seed}"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group)
    try:
        found = boosting._thresholds(GBTClassifier(seed=seed), features, count)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    for name, thresholds in zip(features.columns, found, strict=True):
        alone = features.select(
            array_to_vector(F.array(name)).alias("features"), F.col(name).alias("label")
        )
        tests = (
            DecisionTreeRegressor(maxDepth=30, seed=seed)
            .fit(alone)
            .toDebugString.split("<=")[1:]
        )
        taken = sorted(float(test.partition(")")[0]) for test in tests)
        # A tree takes only the first of several thresholds that have no value between them.
        values = np.sort(features.select(name).toArrow()[0].to_numpy())
        _, firsts = np.unique(
            np.searchsorted(values, thresholds, "right"), return_index=True
        )
        assert [thresholds[first] for first in firsts] == taken
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 1


def test_the_subsamples_of_all_trees_travel_in_a_few_words(spark):
    examples = spark.range(0, 3_000, 1, 3)
    drawn = boosting._with_subsample_masks(
        GBTClassifier(maxIter=200, subsamplingRate=0.8, seed=42), examples
    )
    words = np.array(drawn.toArrow()["draws"].to_pylist(), "<i8")
    expected = examples.select(
        *(F.rand(43 + tree) < 0.8 for tree in range(200))
    ).toArrow()
    assert words.shape == (3_000, 4)
    assert (
        np.unpackbits(words.view(np.uint8), axis=1, count=200, bitorder="little")
        == np.array(expected)
    ).all()


def test_a_level_reads_only_the_draws_of_its_stage_and_a_fit_leaves_nothing_cached(
    spark, rows
):
    grow, stages = boosting._grow, set()

    def watched(blocks, *settings):
        stages.update(blocks.map(lambda block: len(block["draws"])).collect())
        return grow(blocks, *settings)

    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    with mock.patch.multiple(boosting, MIN_ROWS_FOR_BLOCKS=0, _grow=watched):
        model = ConfidenceModel.fit(rows, BoostingParams(trees=10, depth=1))
    assert model.trees.getNumTrees == 10
    assert stages == {1}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_blocks_hold_all_examples_in_the_order_of_their_cells(rows):
    grow, seen = boosting._grow, []

    def watched(blocks, *settings):
        seen.extend(blocks.map(lambda block: block["cells"][0].tolist()).collect())
        return grow(blocks, *settings)

    with mock.patch.multiple(boosting, MIN_ROWS_FOR_BLOCKS=0, _grow=watched):
        ConfidenceModel.fit(rows, BoostingParams(trees=1, depth=1))
    assert sum(map(len, seen)) == rows.count()
    assert all(cells == sorted(cells) for cells in seen)


def test_the_examples_are_read_once_for_the_scaling_and_once_for_all_codes(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    examples = make_synthetic_examples(spark, 300)
    encoder = FeatureEncoder.fit(examples.mapInArrow(counted, examples.schema))
    assert {name: table.count() for name, table in encoder.codes.items()} == {
        "route_short_name": 11,
        "stop_id": 97,
    }
    assert reads.value == 2 * 300
