"""Queries for ML training data, features, scoring and evaluation."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrival_stability.model import examples
from arrival_stability.model.confidence import PROBABILITY_COL
from arrival_stability.model.correction import PREDICTED_SHIFT_COL
from arrival_stability.model.examples import EXAMPLE_KEY, LABEL_COL, SIGNED_SHIFT_COL
from arrival_stability.model.features import ENCODED_FEATURES, FeatureEncoder
from arrival_stability.model.stability import feature_stability
from arrival_stability.operators.departures import validate_files, flatten_departures
from arrival_stability.plans import training
from arrival_stability.plans.reports import Report
from arrival_stability.plans.scoring import score_history
from arrival_stability.queries.inputs import (
    LEGACY_RAW,
    QUERY_RUN,
    create_warehouse_with_tables,
    open_landing_folder,
    read_raw_table,
)
from arrival_stability.session import materialize, new_scratch_path
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.tables import RAW

Result = TypeVar("Result", bound=Report)


def shift_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's features, labeled by whether its remaining ETA shift reaches three minutes."""
    return examples.shift_examples(read_raw_table(spark, folder)).drop(SIGNED_SHIFT_COL)


def shift_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether there are enough examples of both classes for training."""
    return examples.compute_label_balance(shift_training_set(spark, folder))


def remaining_shift_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the remaining ETA shift by lead time."""
    return examples.summarize_shift_by_lead_time(shift_training_set(spark, folder))


def shift_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Split the examples into train and test sets, then scale and encode both with an encoder fit on the train set."""
    split_df = materialize(
        examples.split_by_key_hash(shift_training_set(spark, folder))
    )
    encoded_df = FeatureEncoder.fit(split_df.filter("NOT is_test")).transform(split_df)
    return encoded_df.select(
        *EXAMPLE_KEY, _actual_label_column(), "is_test", *ENCODED_FEATURES
    )


def shift_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train the confidence model and return each example's probability, predicted class and trust score."""
    scored_df = _run_report_job(spark, folder, training.train_confidence_model).scored
    return scored_df.select(
        *EXAMPLE_KEY,
        _actual_label_column(),
        "is_test",
        PROBABILITY_COL,
        "prediction",
        "eta_trust_score",
    )


def shift_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confidence model's confusion matrix counts, accuracy and AUC on the test set."""
    return training.train_confidence_model(
        create_warehouse_with_tables(spark, folder, RAW)
    ).evaluation


def shift_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confidence model's feature importances."""
    return training.train_confidence_model(
        create_warehouse_with_tables(spark, folder, RAW)
    ).importance


def route_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confidence model's mean test set score per route, highest risk first."""
    return training.train_confidence_model(
        create_warehouse_with_tables(spark, folder, RAW)
    ).route_scores


def batch_shift_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save one model, then use it to score every valid row of the current and legacy raw tables."""
    warehouse = create_warehouse_with_tables(spark, folder, RAW, LEGACY_RAW)
    model_path = new_scratch_path(spark, "model")
    training.train_confidence_model(warehouse).model.save(model_path)
    current_df, legacy_df = (
        score_history(warehouse, model_path, table_name).select(
            F.lit(source_label).alias("source_table"), "*"
        )
        for source_label, table_name in (("raw", RAW), ("legacy", LEGACY_RAW))
    )
    return current_df.union(legacy_df)


def shift_feature_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift in the examples from the landing files against the historical baseline."""
    departures_df = flatten_departures(
        validate_files(open_landing_folder(folder).read(spark)), QUERY_RUN
    )
    current_df = examples.shift_examples(
        materialize(departures_df.select("run_id", *examples.REQUIRED_COLUMNS))
    )
    return feature_stability(shift_training_set(spark, folder), current_df)


def shift_model_forward_test(spark: SparkSession, folder: str) -> DataFrame:
    """Score trips from the last three days with a model trained on earlier trips."""
    scored_df = _run_report_job(spark, folder, training.forward_test).scored
    return scored_df.select(
        *EXAMPLE_KEY, "start_date", _actual_label_column(), PROBABILITY_COL
    )


def eta_correction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted remaining shift for trips from the last three days."""
    predictions_df = _run_report_job(spark, folder, training.learn_correction).predicted
    return predictions_df.select(*EXAMPLE_KEY, SIGNED_SHIFT_COL, PREDICTED_SHIFT_COL)


def _run_report_job(
    spark: SparkSession, folder: str, job: Callable[[Warehouse], Result]
) -> Result:
    warehouse = create_warehouse_with_tables(spark, folder, RAW)
    report = job(warehouse)
    report.deliver(warehouse)
    return report


def _actual_label_column() -> Column:
    return F.col(LABEL_COL).alias("actual")
