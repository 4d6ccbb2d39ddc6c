"""Queries for the scheduled refresh job and its build, test and verify tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrival_stability import tables
from arrival_stability.plans import build, refresh
from arrival_stability.plans.data_tests import run_data_tests
from arrival_stability.plans.health import run_health_checks
from arrival_stability.queries import inputs
from arrival_stability.sources.dataset import read_table
from arrival_stability.sources.warehouse import Warehouse


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full build and return the row count for each of the ten models."""
    _, mart_warehouse = _build_warehouses(spark, folder)
    return build.count_model_rows(mart_warehouse)


def data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full build and return the result of every declared data test."""
    return run_data_tests(*_build_warehouses(spark, folder)).report


def data_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full build, then persist and return the values that fail data tests."""
    source_warehouse, mart_warehouse = _build_warehouses(spark, folder)
    return run_data_tests(source_warehouse, mart_warehouse).store_failing_values(
        mart_warehouse
    )


def drift_metrics_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatches between the drift metrics mart and the standalone job's output table."""
    warehouse = inputs.create_warehouse_with_tables(spark, folder, tables.RAW)
    build.build_marts(warehouse, warehouse, [tables.DRIFT_METRICS]).raise_on_failure()
    build.build_compact_metrics(warehouse.read(tables.RAW), warehouse)
    return build.reconcile_stored_metrics(warehouse)


def health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full build and return the health check results."""
    return run_health_checks(*_build_warehouses(spark, folder)).report


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run one refresh on copies of the raw, audit and color tables, and return its report."""
    warehouse = inputs.create_warehouse_with_raw_copy(spark, folder)
    warehouse.replace(
        tables.AUDIT, inputs.read_audit_table(spark, folder), "ingestion_date"
    )
    warehouse.replace(tables.ROUTE_COLORS, inputs.read_color_table(spark, folder))
    return refresh.scheduled_refresh(
        warehouse,
        inputs.open_landing_folder(folder),
        color_files=read_table(spark, folder, inputs.COLOR_FILES),
        overrides=inputs.read_name_overrides(spark, folder),
        run=inputs.QUERY_RUN,
    ).report


def _build_warehouses(spark: SparkSession, folder: str) -> tuple[Warehouse, Warehouse]:
    source_warehouse = inputs.create_warehouse_with_tables(
        spark, folder, tables.RAW, tables.AUDIT, tables.ROUTE_COLORS
    )
    mart_warehouse = Warehouse.scratch(spark)
    build.build_marts(source_warehouse, mart_warehouse).raise_on_failure()
    return source_warehouse, mart_warehouse
