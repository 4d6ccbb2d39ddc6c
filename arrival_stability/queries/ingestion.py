"""Queries that ingest landing files into the raw and audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrival_stability import tables
from arrival_stability.operators import departures, envelopes
from arrival_stability.plans import ingest
from arrival_stability.queries import inputs
from arrival_stability.queries.inputs import (
    QUERY_RUN,
    open_landing_folder,
    read_name_overrides,
    read_raw_table,
)
from arrival_stability.sources.dataset import read_table
from arrival_stability.sources.warehouse import Warehouse


def envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header, stop name and response shape of each file in the landing folder."""
    return envelopes.build_envelope_inventory(
        open_landing_folder(folder).read(spark), read_name_overrides(spark, folder)
    )


def boarding_point_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted departure, enriched with the stop attributes from its own envelope."""
    validated_df = departures.validate_files(open_landing_folder(folder).read(spark))
    departures_df = departures.flatten_departures(
        validated_df, QUERY_RUN, read_name_overrides(spark, folder)
    )
    return departures_df.select(
        "file_path", "departure_no", "stop_id", *tables.STOP_ATTRIBUTES
    )


def ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion once into an empty namespace and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest(
        warehouse,
        open_landing_folder(folder),
        QUERY_RUN,
        read_name_overrides(spark, folder),
    )
    return warehouse.read(tables.RAW).select(*tables.RAW_COLUMNS)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion once and return the audit table, with each file's status and its row count or error."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest(warehouse, open_landing_folder(folder), QUERY_RUN)
    return warehouse.read(tables.AUDIT).select(*tables.AUDIT_COLUMNS)


def rejected_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantine table, listing each departure and invalid value that causes a file to be rejected."""
    return ingest.quarantine_invalid_departures(
        Warehouse.scratch(spark), open_landing_folder(folder)
    )


def upgrade_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a legacy raw table to the current schema, append the current rows and return the result."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        tables.RAW, read_table(spark, folder, inputs.LEGACY_RAW), "ingestion_date"
    )
    ingest.open_raw_table(warehouse)
    warehouse.append(tables.RAW, read_raw_table(spark, folder))
    return warehouse.read(tables.RAW).select(*tables.RAW_COLUMNS)
