"""Builders for test rows, envelopes and tables. All stops, trips and routes are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrival_stability import tables
from arrival_stability.queries import inputs
from arrival_stability.sources.landing import FILES_SCHEMA

_RESPONSE_SCHEMA = "fetched_at timestamp, http_status int, body string"
SCHEMAS = {
    tables.RAW: tables.RAW_SCHEMA,
    tables.AUDIT: tables.AUDIT_SCHEMA,
    tables.ROUTE_COLORS: tables.ROUTE_COLORS_SCHEMA,
    inputs.LEGACY_RAW: StructType(
        [
            field
            for field in tables.RAW_SCHEMA
            if field not in tables.STOP_METADATA_FIELDS
        ]
    ),
    inputs.RAW_COMMITS: "commit_id bigint, run_id string, stored_at timestamp",
    inputs.SNAPSHOT_FILES: FILES_SCHEMA,
    inputs.DEPARTURE_RESPONSES: f"response_id bigint, stop_id string, {_RESPONSE_SCHEMA}",
    inputs.STOP_DETAILS: f"response_id bigint, stop_id string, {_RESPONSE_SCHEMA}",
    inputs.STOP_LISTS: f"response_id bigint, {_RESPONSE_SCHEMA}",
    inputs.ROUTE_GROUPS: f"response_id bigint, {_RESPONSE_SCHEMA}",
    inputs.COLOR_FILES: "version_no bigint, content string",
    inputs.NAME_OVERRIDES: "entry_no bigint, stop_id string, stop_name string",
    inputs.CONFIGURED_STOPS: "entry_no bigint, stop_id string",
}


def at(time_of_day: str, day: int = 8) -> datetime:
    """Return a UTC timestamp for the given time and day in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02}T{time_of_day}").replace(tzinfo=UTC)


def make_snapshot(fetched_at: datetime, estimate: datetime | None, **overrides) -> dict:
    """Build a raw snapshot row. Unspecified columns take the default series' values or are null."""
    return {
        "run_id": "earlier-run",
        "ingestion_timestamp": fetched_at,
        "ingestion_date": fetched_at.date(),
        "source_stop_id": "S1",
        "stop_id": "S1:1",
        "stop_name": "Mill Lane",
        "trip_id": "A",
        "route_id": "R0",
        "route_short_name": "1N YELLOW",
        "scheduleddeparture": at("12:20", fetched_at.day),
        "estimateddeparture": estimate,
        **overrides,
    }


def make_departure(estimate: datetime, trip: str = "A", **overrides) -> dict:
    """Build a departure payload for the default series, in the feed's format."""
    times = {
        "scheduled": at("12:20", estimate.day).isoformat(),
        "expected": estimate.isoformat(),
    }
    return {
        "stop_id": "S1:1",
        "trip_id": trip,
        "route_id": "R0",
        "headsign": "1N YELLOW",
        "mins": 9,
        **times,
        **overrides,
    }


def make_envelope(fetched_at: datetime, departures: Iterable, **overrides) -> str:
    header = {
        "fetch_timestamp": fetched_at.isoformat(),
        "stop_id": "S1",
        "stop_name": "Mill Lane",
        "stop_metadata": {},
    }
    return json.dumps(
        {**header, "api_response": {"departures": list(departures)}, **overrides}
    )


def write_landing_files(folder: Path, files: Mapping[str, str]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content, encoding="utf-8")


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = (
        StructType.fromDDL(SCHEMAS[table_name])
        if isinstance(SCHEMAS[table_name], str)
        else SCHEMAS[table_name]
    )
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write every query input table to `folder` and return its path. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()
