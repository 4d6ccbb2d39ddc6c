"""Helpers for loading job inputs from a folder of exported tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from arrival_stability import tables
from arrival_stability.operators.departures import IngestionRun
from arrival_stability.sources.dataset import read_table, table_path
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.warehouse import Warehouse

LEGACY_RAW = "legacy_departure_snapshots"
RAW_COMMITS = "raw_commits"
SNAPSHOT_FILES = "snapshot_files"
DEPARTURE_RESPONSES = "departure_responses"
STOP_DETAILS = "stop_detail_responses"
STOP_LISTS = "stop_list_responses"
ROUTE_GROUPS = "route_group_responses"
COLOR_FILES = "route_color_files"
NAME_OVERRIDES = "stop_name_overrides"
CONFIGURED_STOPS = "configured_stops"

LANDING_LABEL = "raw-departures"

# Use a fixed timestamp and run ID so that query results are deterministic.
QUERY_TIME = datetime(2025, 3, 21, 6, tzinfo=UTC)
QUERY_RUN = IngestionRun("run-1", QUERY_TIME)


def read_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, tables.RAW)


def read_audit_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, tables.AUDIT)


def read_color_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, tables.ROUTE_COLORS)


def read_name_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, NAME_OVERRIDES)


def open_landing_folder(folder: str) -> LandingFolder:
    """Open the exported snapshot files, which use the packed landing folder layout."""
    return LandingFolder(
        table_path(folder, SNAPSHOT_FILES), packed=True, label=LANDING_LABEL
    )


def create_warehouse_with_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> Warehouse:
    """Create a scratch namespace and register the given exported tables in it, for jobs that only read them."""
    warehouse = Warehouse.scratch(spark)
    for table_name in table_names:
        warehouse.attach(table_name, table_path(folder, table_name))
    return warehouse


def create_warehouse_with_raw_copy(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch namespace with its own copy of the raw table, for jobs that append to it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.copy_in(tables.RAW, read_raw_table(spark, folder), "ingestion_date")
    return warehouse


def stored(table_name: str, df: DataFrame) -> DataFrame:
    """Write the DataFrame to a table in a scratch namespace and read it back."""
    return Warehouse.scratch(df.sparkSession).replace(table_name, df)
