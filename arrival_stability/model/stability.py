"""Measure feature drift between new examples and a model's training baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.model.features import FEATURES
from arrival_stability.operators.quantiles import (
    nearest_rank,
    find_double_values_at_ranks,
)
from arrival_stability.session import materialize, create_small_df

# These are binned by the baseline's deciles. All other features get one bin per distinct value.
CONTINUOUS_FEATURES = (
    "time_to_departure_minutes",
    "current_offset_minutes",
    "minutes_till_departure",
    "snapshot_number",
)
# Added to every baseline and current bin count, so that an empty bin has a finite logarithm.
SMOOTHING = 0.5


def feature_stability(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) and count current rows in bins with no baseline rows.

    The result always has one row per feature. Its metrics are null if either input is empty.
    """
    counts = materialize(
        baseline.select(*FEATURES, F.lit(True).alias("is_baseline"))
        .union(current.select(*FEATURES, F.lit(False)))
        .select("is_baseline", F.inline(F.array(*map(_feature_value_struct, FEATURES))))
        .groupBy("feature", "value", "category")
        .agg(
            F.count_if("is_baseline").alias("baseline"),
            F.count_if(~F.col("is_baseline")).alias("current"),
        )
    )
    bins = counts.groupBy("feature", "category", _assign_decile(counts)).agg(
        F.sum("baseline").alias("baseline"), F.sum("current").alias("current")
    )

    # Each dataset's proportions sum to one, so the denominators in the log ratio cancel and one pass suffices.
    smoothed = {
        dataset: F.col(dataset) + SMOOTHING for dataset in ("baseline", "current")
    }
    log_ratio = F.log(smoothed["current"] / smoothed["baseline"])
    means = {
        dataset: F.sum(weight * log_ratio) / F.sum(weight)
        for dataset, weight in smoothed.items()
    }
    metrics = {
        "bins": F.count("*"),
        "stability_index": means["current"] - means["baseline"],
        "unseen_rows": F.sum(
            F.when(F.col("baseline") == 0, F.col("current")).otherwise(0)
        ),
    }
    both_non_empty = (F.sum("baseline") > 0) & (F.sum("current") > 0)
    report = bins.groupBy("feature").agg(
        *(F.sum(dataset).alias(f"{dataset}_rows") for dataset in smoothed),
        *(
            F.when(both_non_empty, metric).alias(name)
            for name, metric in metrics.items()
        ),
    )
    features = create_small_df(
        baseline.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    return features.join(report, "feature", "left").fillna(
        0, ["baseline_rows", "current_rows"]
    )


def _feature_value_struct(feature: str) -> Column:
    value, category = (
        (F.col(feature), F.lit(None))
        if feature in CONTINUOUS_FEATURES
        else (F.lit(None), F.col(feature))
    )
    return F.struct(
        F.lit(feature).alias("feature"),
        value.cast("double").alias("value"),
        category.cast("string").alias("category"),
    )


def _assign_decile(counts: DataFrame) -> Column:
    """Return each value's baseline decile bin (0-9). Collects one row per continuous feature to the driver."""
    frequencies = counts.filter("value IS NOT NULL AND baseline > 0").withColumnRenamed(
        "baseline", "frequency"
    )
    ranks = {f"p{percent}": nearest_rank(percent) for percent in range(10, 100, 10)}
    decile = F.lit(0)
    for row in find_double_values_at_ranks(frequencies, ["feature"], ranks).collect():
        bin_index = sum((F.col("value") > row[name]).cast("int") for name in ranks)
        decile = F.when(F.col("feature") == row.feature, bin_index).otherwise(decile)
    return decile.alias("decile")
