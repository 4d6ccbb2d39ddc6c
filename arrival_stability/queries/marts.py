"""Standalone queries for the staging models, the drift metrics mart and its five summary marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrival_stability import tables
from arrival_stability.operators import marts, series, staging
from arrival_stability.plans import build
from arrival_stability.queries.inputs import (
    QUERY_TIME,
    read_audit_table,
    read_color_table,
    read_raw_table,
    stored,
)
from arrival_stability.sources.warehouse import Warehouse


def stg_departure_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the raw rows and add a surrogate key, schedule offset and lead time."""
    return staging.stage_snapshots(read_raw_table(spark, folder))


def stg_departure_ingestion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows with a surrogate key added."""
    return staging.stage_audit(read_audit_table(spark, folder))


def int_departure_eta_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ETA change between consecutive observations in each series."""
    staged_df = stg_departure_snapshots(spark, folder)
    updates_df = staging.build_eta_updates(staged_df)
    return updates_df.select(
        "snapshot_key",
        "run_id",
        tables.FETCHED_AT,
        *series.SERIES_KEY,
        "scheduled_departure",
        "estimated_departure",
        *updates_df.drop(*staged_df.columns).columns,
    )


def departure_drift_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the core mart of ETA drift metrics per trip and stop."""
    metrics_df = series.drift_metrics(
        read_raw_table(spark, folder), computed_at=QUERY_TIME
    )
    return stored(tables.DRIFT_METRICS, metrics_df)


def drift_metrics_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the standalone job's narrower metrics table, without deduplicating the input rows."""
    return build.build_compact_metrics(
        read_raw_table(spark, folder), Warehouse.scratch(spark), computed_at=QUERY_TIME
    )


def dated_drift_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute drift per scheduled date, unaffected by reused trip IDs or re-ingested files."""
    return series.dated_drift_metrics(read_raw_table(spark, folder))


def daily_stop_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate drift by day and stop."""
    return stored(
        tables.DAILY_STOPS,
        marts.build_daily_stop_summary(
            series.drift_metrics(read_raw_table(spark, folder))
        ),
    )


def daily_route_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate drift by day and route, and join the route colors."""
    metrics_df = series.drift_metrics(read_raw_table(spark, folder), attributes=())
    return stored(
        tables.DAILY_ROUTES,
        marts.build_daily_route_summary(metrics_df, read_color_table(spark, folder)),
    )


def eta_trust_route_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ETA trust score and recommended rider buffer for each route."""
    metrics_df = series.drift_metrics(read_raw_table(spark, folder), attributes=())
    scores_df = marts.route_scores(
        metrics_df, read_color_table(spark, folder), computed_at=QUERY_TIME
    )
    return stored(tables.ROUTE_SCORES, scores_df)


def eta_trust_stop_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ETA trust score, recommended buffer and rider guidance for each stop."""
    metrics_df = series.drift_metrics(read_raw_table(spark, folder))
    return stored(
        tables.STOP_SCORES, marts.build_stop_scores(metrics_df, computed_at=QUERY_TIME)
    )


def eta_trust_route_stop_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ETA trust score for each route and stop pair."""
    metrics_df = series.drift_metrics(
        read_raw_table(spark, folder), attributes=marts.HEATMAP_ATTRIBUTES
    )
    return stored(
        tables.HEATMAP,
        marts.build_route_stop_heatmap(metrics_df, computed_at=QUERY_TIME),
    )


def route_name_trust_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute route scores with one row per combination of route ID and route name."""
    metrics_df = series.drift_metrics(read_raw_table(spark, folder), attributes=())
    return marts.route_scores(
        metrics_df, read_color_table(spark, folder), key=series.ROUTE_KEY
    ).drop("score_computed_at")
