"""Correction model: predicts an estimate's remaining signed shift in minutes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from arrival_stability.model.examples import SEED, SIGNED_SHIFT_COL
from arrival_stability.model.features import FeatureEncoder
from arrival_stability.model.trees import (
    prepare_training_data,
    assemble_training_vectors,
    with_feature_vector,
)

PREDICTED_SHIFT_COL = "predicted_shift_minutes"

# Most of a shift is noise shared by all snapshots of a trip. Shallow trees with large leaves learn
# the systematic component without overfitting to individual trips.
FOREST_NUM_TREES = 30
FOREST_MAX_DEPTH = 5
MIN_LEAF_FRACTION = 0.02


@dataclass(frozen=True)
class CorrectionModel:
    """A fitted random forest regressor and its feature encoder."""

    encoder: FeatureEncoder
    forest: RandomForestRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame, seed: int = SEED) -> CorrectionModel:
        """Fit the feature encoder and the regressor. The input is scanned several times."""
        encoder = FeatureEncoder.fit(train_df)
        regressor = RandomForestRegressor(
            predictionCol=PREDICTED_SHIFT_COL,
            numTrees=FOREST_NUM_TREES,
            maxDepth=FOREST_MAX_DEPTH,
            minWeightFractionPerNode=MIN_LEAF_FRACTION,
            seed=seed,
        )
        return cls(
            encoder,
            regressor.fit(
                assemble_training_vectors(
                    prepare_training_data(train_df, encoder, SIGNED_SHIFT_COL)
                )
            ),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the predicted shift in minutes. Adding it to an estimate gives the corrected estimate."""
        predictions = self.forest.transform(
            with_feature_vector(self.encoder.transform(examples))
        )
        return predictions.select(*examples.columns, PREDICTED_SHIFT_COL)
