"""Ingest each landed file into the raw and audit tables exactly once."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability import tables
from arrival_stability.functions.clock import to_utc_date
from arrival_stability.operators.departures import (
    IngestionRun,
    build_audit_rows,
    validate_files,
    list_departure_errors,
    flatten_departures,
    resolve_fetch_time,
)
from arrival_stability.plans.ledger import FileLedger
from arrival_stability.session import materialize
from arrival_stability.sources.daily_table import DailyTable, collect_distinct_days
from arrival_stability.sources.files import SharedPath
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.warehouse import Warehouse

LEDGER = "ingested_files"
QUARANTINE = "rejected_departures"


def open_raw_table(warehouse: Warehouse) -> DailyTable:
    """Open the raw table, creating it if needed and adding any columns missing from the legacy schema."""
    raw = DailyTable.open(warehouse, tables.RAW, "ingestion_date", tables.RAW_SCHEMA)
    warehouse.add_missing_columns(tables.RAW, tables.STOP_METADATA_FIELDS)
    return raw


def open_audit_table(warehouse: Warehouse) -> DailyTable:
    return DailyTable.open(
        warehouse, tables.AUDIT, "ingestion_date", tables.AUDIT_SCHEMA
    )


def open_ledger(warehouse: Warehouse, landing: LandingFolder) -> FileLedger:
    """Open the ledger of ingested files, creating it and the raw and audit tables if needed."""
    open_raw_table(warehouse)
    open_audit_table(warehouse)
    return FileLedger.open(warehouse, LEDGER, landing)


def ingest(
    warehouse: Warehouse,
    landing: LandingFolder,
    run: IngestionRun | None = None,
    overrides: DataFrame | None = None,
) -> IngestionRun:
    """Resume any interrupted run, then ingest the files not yet claimed by a batch run or stream."""
    run = run or IngestionRun()
    ledger = open_ledger(warehouse, landing)
    ledger.take(
        run,
        lambda files, claiming_run: write_run(
            warehouse, files, claiming_run, landing.origin, overrides
        ),
    )
    return run


def write_run(
    warehouse: Warehouse,
    files: DataFrame,
    run: IngestionRun,
    origin: str,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Append the files' raw rows and then their audit rows, and return the run's stored raw rows.

    Idempotent: a retry with the same files and run appends only the rows still missing from either table.
    """
    validated = materialize(validate_files(files))
    raw = open_raw_table(warehouse)
    audit = open_audit_table(warehouse)
    audit_days = {run.time.astimezone(UTC).date()}
    fetch_days = collect_distinct_days(validated, to_utc_date(resolve_fetch_time(run)))
    recorded_days = _read_run_days(warehouse, run.id) or set()
    _get_run_marker_path(warehouse, run.id).write_text(
        " ".join(map(str, fetch_days | recorded_days))
    )

    _append_missing_rows(
        raw,
        flatten_departures(validated, run, overrides).select(*tables.RAW_COLUMNS),
        run,
        fetch_days,
    )
    _append_missing_rows(
        audit, build_audit_rows(validated, run, origin), run, audit_days
    )
    return _filter_table_by_run(raw, run, fetch_days)


def read_run_rows(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Read a run's raw rows, scanning only the partitions listed in its marker file.

    Falls back to a full scan if the run was written by another program and has no marker file.
    """
    raw = DailyTable(warehouse, tables.RAW, "ingestion_date")
    return _filter_table_by_run(
        raw, IngestionRun(run_id), _read_run_days(warehouse, run_id)
    )


def quarantine_invalid_departures(
    warehouse: Warehouse, landing: LandingFolder
) -> DataFrame:
    """Store the departures and values that cause landed files to be rejected, so the files can be repaired."""
    return warehouse.replace(
        QUARANTINE, list_departure_errors(validate_files(landing.read(warehouse.spark)))
    )


def _get_run_marker_path(warehouse: Warehouse, run_id: str) -> SharedPath:
    return SharedPath(
        warehouse.spark, f"{warehouse.location}/_runs/{quote(run_id, safe='')}.days"
    )


def _read_run_days(warehouse: Warehouse, run_id: str) -> set[date] | None:
    marker_path = _get_run_marker_path(warehouse, run_id)
    return (
        set(map(date.fromisoformat, marker_path.read_text().split()))
        if marker_path.exists()
        else None
    )


def _append_missing_rows(
    table: DailyTable, df: DataFrame, run: IngestionRun, days: Collection[date]
) -> None:
    existing = _filter_table_by_run(table, run, days)
    table.append(
        df if existing.isEmpty() else df.exceptAll(existing.select(*df.columns)), days
    )


def _filter_table_by_run(
    table: DailyTable, run: IngestionRun, days: Collection[date] | None
) -> DataFrame:
    return table.read(days).filter(F.col("run_id") == run.id)
