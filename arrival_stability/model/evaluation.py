"""Model evaluation: confusion matrix, accuracy, exact AUC, per-route scores and correction errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.model.confidence import PROBABILITY_COL
from arrival_stability.model.correction import PREDICTED_SHIFT_COL
from arrival_stability.model.examples import LABEL_COL, SIGNED_SHIFT_COL
from arrival_stability.operators.ranking import with_global_rank

# The cells of the confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {
    "true_stable": (0, 0),
    "false_shaky": (0, 1),
    "false_stable": (1, 0),
    "true_shaky": (1, 1),
}

GREEN_SCORE, AMBER_SCORE = 75, 50
MAX_CHART_ROUTES = 15


def compute_classification_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, confusion matrix, accuracy and ROC AUC, overall or per group.

    The AUC is exact. It is derived from the ranks of the positive rows, with tied probabilities assigned their
    mean rank (the Mann-Whitney statistic), which avoids pairwise comparisons. It is null if a class is missing.
    """
    predictions = scored.filter(F.isnotnull(PROBABILITY_COL)).select(
        *group_cols, PROBABILITY_COL, LABEL_COL, "prediction"
    )
    tie_groups = (
        with_global_rank(predictions, [*group_cols, PROBABILITY_COL])
        .groupBy(*group_cols, PROBABILITY_COL)
        .agg(
            F.min("sort_rank").alias("first_rank"),
            F.expr(
                f"sum({LABEL_COL}) * ((min(sort_rank) + max(sort_rank)) / 2) AS positive_ranks"
            ),
            *(
                F.expr(
                    f"count_if({LABEL_COL} = {actual} AND prediction = {predicted}) AS {cell}"
                )
                for cell, (actual, predicted) in CONFUSION_CELLS.items()
            ),
        )
    )
    totals = tie_groups.groupBy(*group_cols).agg(
        F.min("first_rank").alias("first_rank"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("positive_ranks", *CONFUSION_CELLS)
        ),
    )
    positives = F.expr("false_stable + true_shaky")
    negatives = F.expr("true_stable + false_shaky")
    mean_rank = F.try_divide("positive_ranks", positives) - F.col("first_rank") + 1
    return totals.select(
        *group_cols,
        (positives + negatives).alias("test_rows"),
        *CONFUSION_CELLS,
        F.try_divide(F.expr("true_stable + true_shaky"), positives + negatives).alias(
            "accuracy"
        ),
        F.try_divide(mean_rank - (positives + 1) / 2, negatives).alias("auc"),
    )


def compute_route_model_scores(
    scored: DataFrame, max_chart_routes: int = MAX_CHART_ROUTES
) -> DataFrame:
    """Compute each route's mean probability, mean trust score and chart band, ranked by descending probability."""
    mean_probability = F.col(f"avg_{PROBABILITY_COL}")
    mean_score = F.col("avg_eta_trust_score")
    band = (
        F.when(mean_score >= GREEN_SCORE, "green")
        .when(mean_score >= AMBER_SCORE, "amber")
        .otherwise("red")
    )
    routes = scored.groupBy("route_short_name").agg(
        F.count("*").alias("scored_snapshots"),
        *(
            F.bround(F.avg(name), 3).alias(f"avg_{name}")
            for name in (PROBABILITY_COL, "eta_trust_score")
        ),
    )
    return with_global_rank(
        routes, [mean_probability.desc(), "route_short_name"]
    ).select(
        *routes.columns,
        band.alias("band"),
        F.col("sort_rank").cast("int"),
        (F.col("sort_rank") <= max_chart_routes).alias("in_chart"),
    )


def compute_correction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the MSE and MAE of the estimates before and after correction."""
    errors = {
        "uncorrected": F.col(SIGNED_SHIFT_COL),
        "corrected": F.col(SIGNED_SHIFT_COL) - F.col(PREDICTED_SHIFT_COL),
    }
    return predictions.agg(
        F.count("*").alias("test_rows"),
        *(
            F.avg(error * error).alias(f"{name}_mean_squared_error")
            for name, error in errors.items()
        ),
        *(
            F.avg(F.abs(error)).alias(f"{name}_mean_absolute_error")
            for name, error in errors.items()
        ),
    )
