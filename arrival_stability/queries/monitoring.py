"""Monitoring queries for the feed and ingestion runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from arrival_stability.operators import monitoring, sketches
from arrival_stability.plans.freshness import check_freshness
from arrival_stability.plans.history import store_coverage_sketches
from arrival_stability.plans.reports import IngestionReport
from arrival_stability.queries.inputs import (
    CONFIGURED_STOPS,
    QUERY_TIME,
    RAW_COMMITS,
    create_warehouse_with_tables,
    read_audit_table,
    read_raw_table,
)
from arrival_stability.sources.dataset import read_table
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.tables import AUDIT, RAW

CHECK_TIMES = (
    datetime(2025, 3, 10, 8, tzinfo=UTC),
    datetime(2025, 3, 17, 17, tzinfo=UTC),
    QUERY_TIME,
)


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 combinations of polled stop, stop and route by row count."""
    return monitoring.summarize_feed_coverage(read_raw_table(spark, folder))


def recent_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 most recent audit rows."""
    return monitoring.recent_audit(read_audit_table(spark, folder))


def latest_run_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows of the latest audited run, ordered by polled stop and ETA."""
    return IngestionReport(
        read_raw_table(spark, folder), read_audit_table(spark, folder)
    ).run_rows


def latest_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows of the latest run, ordered by polled stop."""
    return IngestionReport(
        read_raw_table(spark, folder), read_audit_table(spark, folder)
    ).run_audit


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw row counts against the audit table for each run and stop."""
    return monitoring.reconcile_audit(
        read_raw_table(spark, folder), read_audit_table(spark, folder)
    )


def ingestion_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the volume, failure rate and lag of each ingestion run."""
    return monitoring.summarize_ingestion_runs(
        read_audit_table(spark, folder), read_raw_table(spark, folder)
    )


def stop_feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each polled or configured stop as fresh, stale or never seen."""
    configured_stops_df = read_table(spark, folder, CONFIGURED_STOPS)
    return monitoring.compute_stop_feed_freshness(
        read_raw_table(spark, folder),
        read_audit_table(spark, folder),
        configured_stops_df,
    )


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check table-level freshness of the raw and audit tables at each of the three `CHECK_TIMES`."""
    return check_freshness(
        create_warehouse_with_tables(spark, folder, RAW, AUDIT), CHECK_TIMES
    ).report


def storage_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fetch-to-commit latency of raw rows for each day."""
    return monitoring.compute_storage_lag(
        read_raw_table(spark, folder), read_table(spark, folder, RAW_COMMITS)
    )


def feed_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the field name variants and value types in the feed for each day."""
    return monitoring.profile_feed_schema(read_raw_table(spark, folder))


def approx_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of trips, stops and stop visits, per day and overall, from persisted sketches."""
    return sketches.estimate_coverage_by_day(
        store_coverage_sketches(read_raw_table(spark, folder), Warehouse.scratch(spark))
    )


def vanished_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Find departures that dropped out of the feed well before they were due while their stop was still being polled."""
    return monitoring.find_vanished_departures(read_raw_table(spark, folder))
