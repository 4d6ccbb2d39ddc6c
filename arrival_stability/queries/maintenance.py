"""Maintenance jobs that update the raw history and marts without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrival_stability import tables
from arrival_stability.operators.joins import null_safe_join
from arrival_stability.operators.series import SERIES_KEY
from arrival_stability.plans import history, incremental
from arrival_stability.plans.ingest import write_run
from arrival_stability.queries import inputs
from arrival_stability.queries.inputs import (
    QUERY_RUN,
    open_landing_folder,
    read_name_overrides,
    read_raw_table,
)
from arrival_stability.sources.dataset import read_table
from arrival_stability.sources.warehouse import Warehouse


def merge_landed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landing files into a copy of the raw history and return daily row counts before and after."""
    warehouse = inputs.create_warehouse_with_raw_copy(spark, folder)
    return history.merge_landed_files(
        warehouse,
        open_landing_folder(folder),
        QUERY_RUN,
        read_name_overrides(spark, folder),
    )


def compact_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw history without the duplicates caused by re-ingestion and return the result."""
    return history.compact_history(
        read_raw_table(spark, folder), Warehouse.scratch(spark)
    )


def backfill_stop_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing stop metadata in a copy of the raw history and return the backfilled values."""
    stop_details_df = read_table(spark, folder, inputs.STOP_DETAILS)
    return history.backfill_stop_metadata(
        read_raw_table(spark, folder), stop_details_df, Warehouse.scratch(spark)
    )


def upsert_drift_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert drift metrics for a new ingestion run and return the table with each series' change type."""
    warehouse, metrics_update = _ingest_and_update_metrics(
        spark, folder, with_summary=False
    )
    changes_df = metrics_update.changes.select(*SERIES_KEY, "change")
    return null_safe_join(
        warehouse.read(tables.DRIFT_METRICS), changes_df, SERIES_KEY, "left"
    ).select(
        *SERIES_KEY,
        "metric_key",
        "first_ingestion_date",
        "last_ingestion_timestamp",
        "update_count",
        "drift_minutes",
        "net_drift_minutes",
        "monotonicity_violation_count",
        "absolute_eta_movement_minutes",
        "prediction_volatility_minutes",
        F.coalesce("change", F.lit("unchanged")).alias("change"),
    )


def refresh_daily_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the daily stop summary for a new ingestion run and flag the overwritten days."""
    warehouse, metrics_update = _ingest_and_update_metrics(
        spark, folder, with_summary=True
    )
    return warehouse.read(tables.DAILY_STOPS).select(
        "service_date",
        "stop_id",
        "observed_trip_count",
        "avg_drift_minutes",
        "p90_drift_minutes",
        "avg_update_count",
        "pct_trips_drift_ge_5_min",
        F.col("service_date").isin(metrics_update.days).alias("day_replaced"),
    )


def _ingest_and_update_metrics(
    spark: SparkSession, folder: str, *, with_summary: bool
) -> tuple[Warehouse, incremental.MetricsUpdate]:
    warehouse = inputs.create_warehouse_with_raw_copy(spark, folder)
    landing = open_landing_folder(folder)
    incremental.start_incremental(warehouse, with_summary=with_summary)
    new_rows_df = write_run(
        warehouse,
        landing.read(spark),
        QUERY_RUN,
        landing.origin,
        read_name_overrides(spark, folder),
    )
    return warehouse, incremental.apply_incremental_update(warehouse, new_rows_df)
