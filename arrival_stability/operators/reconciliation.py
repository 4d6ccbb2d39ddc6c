"""Reconcile the drift mart with the output of the standalone metrics job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.operators.series import SERIES_KEY

TOLERANCE = 1e-6


def reconcile_metrics(
    mart: DataFrame, compact: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare each series in either table, reporting whether it matches and which mart columns differ.

    Columns are matched by name, ignoring underscores. `metric_computed_at` is excluded from the comparison.
    """
    compact_names = {name.replace("_", ""): name for name in compact.columns}
    common_cols = sorted(
        name
        for name in mart.columns
        if name.replace("_", "") in compact_names
        and name not in (*SERIES_KEY, "metric_computed_at")
    )

    def is_mismatch(name: str) -> Column:
        mart_value = F.col("mart")[name]
        compact_value = F.col("compact")[name]
        not_equal = ~mart_value.eqNullSafe(compact_value)
        is_double = mart.schema[name].dataType.typeName() == "double"
        return (
            F.coalesce(F.abs(mart_value - compact_value) > tolerance, not_equal)
            if is_double
            else not_equal
        )

    join_key = F.struct(*SERIES_KEY).alias("series")
    renamed_cols = (
        F.col(compact_names[name.replace("_", "")]).alias(name) for name in common_cols
    )
    joined = mart.select(join_key, F.struct(*common_cols).alias("mart")).join(
        compact.select(join_key, F.struct(*renamed_cols).alias("compact")),
        "series",
        "full",
    )
    unmatched_verdict = F.when(F.isnull("compact"), "mart_only").when(
        F.isnull("mart"), "compact_only"
    )
    differing_cols = F.concat_ws(
        ",", *(F.when(is_mismatch(name), name) for name in common_cols)
    )
    return joined.withColumn(
        "differing_columns", F.when(F.isnull(unmatched_verdict), differing_cols)
    ).select(
        "series.*",
        unmatched_verdict.when(F.col("differing_columns") == "", "equal")
        .otherwise("different")
        .alias("verdict"),
        "differing_columns",
        F.col("mart.update_count").alias("mart_update_count"),
        F.col("compact.update_count").alias("compact_update_count"),
    )
