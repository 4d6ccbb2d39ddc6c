"""Additional trust queries: hourly breakdowns, trends, backtests, anomalies and drift attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrival_stability.operators import effects, marts, segments, trends
from arrival_stability.operators.departures import validate_files, flatten_departures
from arrival_stability.operators.series import (
    ROUTE_KEY,
    compute_dated_series_drift,
    drift_metrics,
    compute_series_drift,
)
from arrival_stability.queries.inputs import (
    QUERY_RUN,
    read_color_table,
    open_landing_folder,
    read_raw_table,
)
from arrival_stability.session import materialize


def files_to_route_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Compute route trust scores directly from the landing files, without a stored history."""
    raw_df = materialize(
        flatten_departures(
            validate_files(open_landing_folder(folder).read(spark)), QUERY_RUN
        )
    )
    return marts.route_scores(
        drift_metrics(raw_df, attributes=()), read_color_table(spark, folder)
    ).select(
        *ROUTE_KEY,
        "route_group_name",
        "hex_color",
        "observed_trip_count",
        "avg_drift_minutes",
        "avg_update_count",
        "p90_drift_minutes",
        "eta_trust_score",
        "suggested_buffer_minutes",
        "eta_trust_label",
    )


def dated_route_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each route's trust score with and without splitting series by day."""
    raw_df = read_raw_table(spark, folder)
    return trends.compute_dated_route_trust(
        compute_dated_series_drift(raw_df), compute_series_drift(raw_df)
    )


def route_hour_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's trust score by hour of day, split into weekdays and weekends."""
    return trends.compute_hourly_route_trust(
        compute_dated_series_drift(read_raw_table(spark, folder))
    )


def rolling_route_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's rolling seven-day trust score."""
    return trends.compute_rolling_route_trust(
        compute_series_drift(read_raw_table(spark, folder))
    )


def buffer_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest whether the previous week's buffer would have covered each day's drift."""
    return trends.backtest_buffers(compute_series_drift(read_raw_table(spark, folder)))


def drift_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series with anomalously high drift for their route."""
    return trends.detect_drift_anomalies(
        compute_series_drift(read_raw_table(spark, folder))
    )


def route_stop_drift_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the minutes of drift attributable to each route and each stop."""
    return effects.fit_drift_effects(
        compute_series_drift(read_raw_table(spark, folder))
    )


def route_segment_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's predicted delay increase between adjacent stops, and how often they are out of order."""
    return segments.compute_route_segment_delay(read_raw_table(spark, folder))
