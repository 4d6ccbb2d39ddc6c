"""Queries for the exploration report, the dashboard and their individual sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrival_stability import tables
from arrival_stability.operators import dashboard, exploration, marts
from arrival_stability.operators.series import (
    compute_series_drift_with_counts,
    drift_metrics,
    compute_series_drift,
)
from arrival_stability.plans.build import build_marts
from arrival_stability.plans.reports import Dashboard, ExplorationReport
from arrival_stability.queries.inputs import (
    create_warehouse_with_tables,
    read_color_table,
    read_raw_table,
)
from arrival_stability.session import materialize
from arrival_stability.sources.warehouse import Warehouse

_LABEL_ATTRIBUTES = ("stop_name", "stop_display_name")


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full exploration report and return its summary metrics, which are zero if there are no series."""
    raw_df = read_raw_table(spark, folder)
    metrics_df = materialize(compute_series_drift_with_counts(raw_df, ["stop_name"]))
    return ExplorationReport(metrics_df, raw_df).deliver(Warehouse.scratch(spark))[
        "overview"
    ]


def drift_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of drift across all series, with 30 equal-width bins."""
    return exploration.compute_drift_histogram(
        compute_series_drift(read_raw_table(spark, folder))
    )


def drift_exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median and 90th percentile of drift, used to annotate the histogram."""
    return exploration.compute_exact_drift_quantiles(
        compute_series_drift(read_raw_table(spark, folder))
    )


def route_drift_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return all route names, sorted by drift in descending order."""
    return exploration.profile_route_drift(
        compute_series_drift_with_counts(read_raw_table(spark, folder))
    )


def stop_drift_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stops, sorted by drift in descending order."""
    return exploration.profile_stop_drift(
        compute_series_drift(read_raw_table(spark, folder), ["stop_name"])
    )


def top_drift_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 route names with the highest drift."""
    return exploration.get_top_drift_routes(
        compute_series_drift(read_raw_table(spark, folder))
    )


def top_drift_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 stops with the highest drift."""
    return exploration.get_top_drift_stops(
        compute_series_drift(read_raw_table(spark, folder), ["stop_name"])
    )


def trips_by_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return all series, sorted by drift in descending order."""
    return exploration.rank_trips_by_drift(
        compute_series_drift_with_counts(read_raw_table(spark, folder))
    )


def featured_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series with the highest drift among those with enough observations."""
    return exploration.select_featured_trip(
        compute_series_drift_with_counts(read_raw_table(spark, folder), ["stop_name"])
    )


def featured_trip_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the featured trip's ETA at each poll."""
    raw_df = read_raw_table(spark, folder)
    return exploration.build_featured_trip_lifecycle(
        compute_series_drift_with_counts(raw_df, ["stop_name"]), raw_df
    )


def trip_lifecycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ETA at each poll for every trip and stop."""
    return exploration.build_trip_lifecycles(read_raw_table(spark, folder))


def stop_display_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stop's label, score, buffer and traffic-light color for charting."""
    return exploration.compute_stop_display_grades(
        compute_series_drift(read_raw_table(spark, folder), _LABEL_ATTRIBUTES)
    )


def dashboard_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard's marts, write its feeds and return its headline metrics."""
    warehouse = create_warehouse_with_tables(
        spark, folder, tables.RAW, tables.ROUTE_COLORS
    )
    models = (tables.STAGED_COLORS, tables.DRIFT_METRICS, *tables.TRUST_MARTS)
    build_marts(warehouse, warehouse, models).raise_on_failure()
    return Dashboard(warehouse).deliver(warehouse)["headline"]


def dashboard_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's route feed, sorted by trust score in ascending order."""
    metrics_df = drift_metrics(read_raw_table(spark, folder), attributes=())
    return dashboard.build_route_feed(
        marts.route_scores(metrics_df, read_color_table(spark, folder))
    )


def dashboard_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's stop feed, sorted by buffer in descending order."""
    metrics_df = drift_metrics(
        read_raw_table(spark, folder), attributes=_LABEL_ATTRIBUTES
    )
    return dashboard.build_stop_feed(marts.build_stop_scores(metrics_df))


def dashboard_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's route-by-stop heatmap cells, sorted by drift in descending order."""
    metrics_df = drift_metrics(
        read_raw_table(spark, folder), attributes=_LABEL_ATTRIBUTES
    )
    return dashboard.build_heatmap_feed(marts.build_route_stop_heatmap(metrics_df))
