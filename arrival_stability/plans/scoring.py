"""Batch scoring of historical snapshots with a saved confidence model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arrival_stability.model.confidence import PROBABILITY_COL, ConfidenceModel
from arrival_stability.model.examples import (
    EXAMPLE_KEY,
    LABEL_COL,
    SHIFT_THRESHOLD_MINUTES,
    build_labeled_snapshots,
)
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.tables import ESTIMATE, FETCHED_AT


def score_history(
    warehouse: Warehouse,
    model_path: str,
    table_name: str,
    threshold_minutes: float = SHIFT_THRESHOLD_MINUTES,
) -> DataFrame:
    """Score every valid row of the table without retraining, and overwrite `<table_name>_scores` with the result.

    This includes the last row of each series, short series, and stops and routes not seen in training. `actual` holds
    the label for rows that qualify as training examples and is null otherwise. Raises `ModelNotFoundError` if the
    model does not exist, and `MissingColumnsError` if the table lacks required columns.
    """
    model = ConfidenceModel.load(warehouse.spark, model_path)
    scored_df = model.score(
        build_labeled_snapshots(warehouse.read(table_name), threshold_minutes)
    )
    output_df = scored_df.selectExpr(
        *EXAMPLE_KEY,
        FETCHED_AT,
        ESTIMATE,
        f"if(is_example, {LABEL_COL}, NULL) AS actual",
        PROBABILITY_COL,
        "prediction",
        "eta_trust_score",
    )
    return warehouse.replace(f"{table_name}_scores", output_df)
