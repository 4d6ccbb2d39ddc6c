"""Confidence model: predicts whether an estimate will shift by at least the threshold and derives a trust score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrival_stability.model.boosting import fit_boosted_trees
from arrival_stability.model.examples import EXAMPLE_KEY, LABEL_COL, SEED
from arrival_stability.model.features import FEATURES, FeatureEncoder
from arrival_stability.model.margins import predict_probability
from arrival_stability.model.trees import (
    validated_feature_columns,
    prepare_training_data,
)
from arrival_stability.operators.ranking import with_global_rank
from arrival_stability.session import materialize, create_small_df
from arrival_stability.sources.files import SharedPath

PROBABILITY_COL = "shaky_eta_probability"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no complete model exists at the given path."""


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the gradient-boosted trees.

    Training scans the examples once per level of each tree. `max_examples` caps the number of training examples,
    sampled by key hash; by default all are used. The feature encoder is always fitted on the full training set.
    """

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.1
    subsample: float = 0.8
    seed: int = SEED
    max_examples: int | None = None


DEFAULT_BOOSTING_PARAMS = BoostingParams()


@dataclass(frozen=True)
class ConfidenceModel:
    """A fitted gradient-boosted tree classifier and its feature encoder."""

    encoder: FeatureEncoder
    trees: GBTClassificationModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, params: BoostingParams = DEFAULT_BOOSTING_PARAMS
    ) -> ConfidenceModel:
        """Fit the feature encoder and the classifier. The input is scanned several times."""
        encoder = FeatureEncoder.fit(train_df)
        if params.max_examples:
            ranked = with_global_rank(
                train_df,
                [F.xxhash64(*EXAMPLE_KEY, F.lit(params.seed)), *EXAMPLE_KEY],
                "draw",
            )
            train_df = materialize(ranked.filter(F.col("draw") <= params.max_examples))
        classifier = GBTClassifier(
            maxIter=params.trees,
            maxDepth=params.depth,
            stepSize=params.learning_rate,
            subsamplingRate=params.subsample,
            seed=params.seed,
        )
        return cls(
            encoder,
            fit_boosted_trees(
                classifier, prepare_training_data(train_df, encoder, LABEL_COL)
            ),
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the probability of a shift, the predicted class, and a trust score from 0 to 100."""
        encoded = self.encoder.transform(examples)
        scored = encoded.select(
            *examples.columns,
            predict_probability(self.trees, validated_feature_columns()).alias(
                PROBABILITY_COL
            ),
        )
        return scored.withColumns(
            {
                "prediction": (F.col(PROBABILITY_COL) > 0.5).cast("int"),
                "eta_trust_score": F.rint(100 - 100 * F.col(PROBABILITY_COL)).cast(
                    "int"
                ),
            }
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total impurity reduction, in descending order."""
        importances = zip(
            FEATURES, self.trees.featureImportances.toArray().tolist(), strict=True
        )
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        return create_small_df(
            spark, rows, "feature string, importance double, sort_rank int"
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.encoder.save(path)
        self.trees.save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConfidenceModel:
        if not SharedPath(spark, f"{path}/trees/data").exists():
            raise ModelNotFoundError(f"There is no model in {path}.")
        return cls(
            FeatureEncoder.load(spark, path),
            GBTClassificationModel.load(f"{path}/trees"),
        )
