"""Drift metric marts, aggregated by date and stop, date and route, route, stop, and route and stop."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions.clock import mean_minutes, timestamp_or_now
from arrival_stability.functions.grades import trust_grade
from arrival_stability.operators.palette import (
    COLOR_COLUMNS,
    with_exact_colors,
    with_longest_match_colors,
)
from arrival_stability.operators.series import ROUTE_KEY, get_stop_attribute_columns
from arrival_stability.tables import STOP_ATTRIBUTES

# A percentile of n drift values is always an observed value. It is exact when n is below half this accuracy,
# and otherwise has a rank error of at most n / 5000. Spark's default accuracy of 10,000 only just meets that bound.
PERCENTILE_ACCURACY = 25_000
DRIFT_THRESHOLDS = (2, 5, 10)
HEATMAP_ATTRIBUTES = STOP_ATTRIBUTES[: STOP_ATTRIBUTES.index("stop_code")]


def drift_percentiles(
    *percents: int, accuracy: int = PERCENTILE_ACCURACY
) -> list[Column]:
    """Return percentile aggregates (e.g. `p50_drift_minutes`) that share one mergeable, bounded-size sketch."""
    percentiles = F.percentile_approx(
        "drift_minutes", [percent / 100 for percent in percents], accuracy
    )
    return [
        percentiles[index].alias(f"p{percent}_drift_minutes")
        for index, percent in enumerate(percents)
    ]


def filter_named_routes(metrics: DataFrame) -> DataFrame:
    return metrics.filter("route_short_name IS NOT NULL")


def build_daily_stop_summary(metrics: DataFrame) -> DataFrame:
    """Aggregate drift by stop and service date. Each series is attributed to the date it was first seen."""
    return metrics.groupBy(_service_date(), "stop_id").agg(
        *_max_stop_attributes(metrics, STOP_ATTRIBUTES), *_drift_aggregates()
    )


def build_daily_route_summary(metrics: DataFrame, colors: DataFrame) -> DataFrame:
    """Aggregate drift by route and service date. Colours are joined last so they cannot affect the aggregates."""
    key = ["service_date", *ROUTE_KEY]
    summary = metrics.groupBy(_service_date(), *ROUTE_KEY).agg(*_drift_aggregates())
    return with_exact_colors(summary, colors).select(
        *key, *COLOR_COLUMNS, *summary.columns[len(key) :]
    )


def route_scores(
    metrics: DataFrame,
    colors: DataFrame,
    *,
    key: Sequence[str] = ("route_id",),
    computed_at: datetime | None = None,
) -> DataFrame:
    """Compute the trust score and recommended buffer for each route.

    A route ID with several names is reported under the name that best matches a colour group.
    Pass `key=ROUTE_KEY` to keep one row per name. "Late" and "early" refer to the sign of the net drift.
    """
    net_drift = F.col("net_drift_minutes")
    direction_aggs = {
        "avg_net_drift_minutes": mean_minutes("net_drift_minutes"),
        "pct_trips_ran_late": _fraction_where(net_drift > 0),
        "pct_trips_ran_early": _fraction_where(net_drift < 0),
    }
    summary = (
        filter_named_routes(metrics)
        .groupBy(*ROUTE_KEY)
        .agg(
            *_drift_aggregates(),
            *(column.alias(name) for name, column in direction_aggs.items()),
        )
    )
    grade_cols = trust_grade("p90_drift_minutes")
    return (
        with_longest_match_colors(summary, colors, key)
        .withColumns(grade_cols)
        .select(
            *ROUTE_KEY,
            *COLOR_COLUMNS,
            *summary.drop(*ROUTE_KEY, *direction_aggs).columns,
            *grade_cols,
            *direction_aggs,
        )
        .withColumn("score_computed_at", timestamp_or_now(computed_at))
    )


def build_stop_scores(
    metrics: DataFrame, *, computed_at: datetime | None = None
) -> DataFrame:
    """Compute the trust score, buffer and guidance for each stop or platform."""
    summary = metrics.groupBy("stop_id").agg(
        *_max_stop_attributes(metrics, STOP_ATTRIBUTES), *_drift_aggregates()
    )
    return _with_trust_grade(summary, computed_at)


def build_route_stop_heatmap(
    metrics: DataFrame, *, computed_at: datetime | None = None
) -> DataFrame:
    """Compute the trust score for each route and stop it serves, with one row per heatmap cell."""
    summary = (
        filter_named_routes(metrics)
        .groupBy(*ROUTE_KEY, "stop_id")
        .agg(
            *_max_stop_attributes(metrics, HEATMAP_ATTRIBUTES),
            *_drift_aggregates(percents=(50, 90), thresholds=()),
        )
    )
    return _with_trust_grade(summary, computed_at).drop("student_guidance")


def _drift_aggregates(
    percents: Sequence[int] = (50, 90, 95), thresholds: Sequence[int] = DRIFT_THRESHOLDS
) -> list[Column]:
    drift = F.col("drift_minutes")
    return [
        F.count("*").alias("observed_trip_count"),
        mean_minutes("drift_minutes").alias("avg_drift_minutes"),
        *drift_percentiles(*percents),
        *(
            F.avg(name).alias(f"avg_{name}")
            for name in ("update_count", "monotonicity_violation_count")
        ),
        *(
            _fraction_where(drift >= minutes).alias(f"pct_trips_drift_ge_{minutes}_min")
            for minutes in thresholds
        ),
    ]


def _with_trust_grade(summary: DataFrame, computed_at: datetime | None) -> DataFrame:
    return summary.withColumns(
        {
            **trust_grade("p90_drift_minutes"),
            "score_computed_at": timestamp_or_now(computed_at),
        }
    )


def _service_date() -> Column:
    return F.col("first_ingestion_date").alias("service_date")


def _max_stop_attributes(metrics: DataFrame, attributes: Sequence[str]) -> list[Column]:
    return [
        F.max(name).alias(name)
        for name in get_stop_attribute_columns(metrics)
        if name in attributes
    ]


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")
