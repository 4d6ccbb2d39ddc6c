"""ML jobs: confidence model training and evaluation, out-of-time validation, and correction model training."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.model import evaluation
from arrival_stability.model.confidence import (
    DEFAULT_BOOSTING_PARAMS,
    PROBABILITY_COL,
    BoostingParams,
    ConfidenceModel,
)
from arrival_stability.model.correction import PREDICTED_SHIFT_COL, CorrectionModel
from arrival_stability.model.examples import (
    MIN_TRAINING_ROWS,
    SHIFT_THRESHOLD_MINUTES,
    SIGNED_SHIFT_COL,
    compute_label_balance,
    require_both_classes,
    shift_examples,
    split_by_key_hash,
    split_by_start_day,
)
from arrival_stability.plans.reports import Report
from arrival_stability.session import materialize
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.tables import RAW

# Larger shifts are outliers caused by trip IDs being reused on another day, not by traffic.
MAX_CORRECTION_MINUTES = 60


@dataclass(frozen=True)
class Training(Report):
    """A fitted confidence model and all scored examples. `is_test` marks the holdout set."""

    model: ConfidenceModel
    scored: DataFrame

    NAME = "model"
    PARTS = ("evaluation", "importance", "route_scores")

    @cached_property
    def evaluation(self) -> DataFrame:
        """Total and positive example counts, plus classification metrics on the test set."""
        label_balance = compute_label_balance(self.scored).first()
        count_cols = [
            F.lit(label_balance[name]).cast("long").alias(name)
            for name in ("training_rows", "positive_rows")
        ]
        return evaluation.compute_classification_metrics(
            self.scored.filter("is_test")
        ).select(*count_cols, "*")

    @cached_property
    def importance(self) -> DataFrame:
        return self.model.feature_importance(self.scored.sparkSession)

    @cached_property
    def route_scores(self) -> DataFrame:
        return evaluation.compute_route_model_scores(self.scored.filter("is_test"))


@dataclass(frozen=True)
class ForwardTestReport(Report):
    """Examples from the most recent trips, scored by a model trained only on earlier trips."""

    scored: DataFrame

    NAME = "forward_test"
    PARTS = ("by_day",)

    @cached_property
    def by_day(self) -> DataFrame:
        return evaluation.compute_classification_metrics(
            self.scored, ["start_date"]
        ).orderBy("start_date")


@dataclass(frozen=True)
class CorrectionReport(Report):
    """Examples from the most recent trips, with the shift predicted by a model trained on earlier trips."""

    predicted: DataFrame

    NAME = "correction"
    PARTS = ("errors",)

    @cached_property
    def errors(self) -> DataFrame:
        return evaluation.compute_correction_errors(self.predicted)


def train_confidence_model(
    warehouse: Warehouse,
    threshold_minutes: float = SHIFT_THRESHOLD_MINUTES,
    min_rows: int = MIN_TRAINING_ROWS,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> Training:
    """Fit the model on a hash-based 75% training split. Raises if there are too few examples or only one class."""
    examples_df = materialize(
        split_by_key_hash(shift_examples(warehouse.read(RAW), threshold_minutes))
    )
    require_both_classes(examples_df, min_rows)
    model = ConfidenceModel.fit(examples_df.filter("NOT is_test"), boosting)
    return Training(model, materialize(model.score(examples_df)))


def evaluate_saved_model(
    warehouse: Warehouse,
    model_path: str,
    threshold_minutes: float = SHIFT_THRESHOLD_MINUTES,
) -> Training:
    """Evaluate a saved model without retraining, using the same holdout set and reports as `train_confidence_model`."""
    model = ConfidenceModel.load(warehouse.spark, model_path)
    examples_df = split_by_key_hash(
        shift_examples(warehouse.read(RAW), threshold_minutes)
    )
    return Training(model, materialize(model.score(examples_df)))


def forward_test(
    warehouse: Warehouse,
    threshold_minutes: float = SHIFT_THRESHOLD_MINUTES,
    min_rows: int = MIN_TRAINING_ROWS,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> ForwardTestReport:
    """Hold out and score whole trips from the most recent days. Scores are null if training data is insufficient."""
    examples_df = split_by_start_day(
        shift_examples(warehouse.read(RAW), threshold_minutes)
    )
    train_df = examples_df.filter("NOT is_test")
    test_df = examples_df.filter("is_test")
    if compute_label_balance(train_df, min_rows).first().verdict != "ok":
        return ForwardTestReport(
            test_df.withColumns(
                {
                    PROBABILITY_COL: F.expr("double(NULL)"),
                    "prediction": F.expr("int(NULL)"),
                }
            )
        )
    return ForwardTestReport(
        materialize(ConfidenceModel.fit(train_df, boosting).score(test_df))
    )


def learn_correction(
    warehouse: Warehouse, min_rows: int = MIN_TRAINING_ROWS
) -> CorrectionReport:
    """Fit on earlier trips and predict the signed shift for recent ones. Predictions are null with too few training rows."""
    examples_df = split_by_start_day(shift_examples(warehouse.read(RAW))).filter(
        F.abs(SIGNED_SHIFT_COL) <= MAX_CORRECTION_MINUTES
    )
    train_df = examples_df.filter("NOT is_test")
    test_df = examples_df.filter("is_test")
    if train_df.count() < min_rows:
        return CorrectionReport(
            test_df.withColumn(PREDICTED_SHIFT_COL, F.expr("double(NULL)"))
        )
    return CorrectionReport(materialize(CorrectionModel.fit(train_df).predict(test_df)))
