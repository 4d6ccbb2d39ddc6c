"""Table names and schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW = "raw_departure_snapshots"
AUDIT = "departure_ingestion_audit"
ROUTE_COLORS = "route_colors"

STAGED_SNAPSHOTS = "stg_departure_snapshots"
STAGED_AUDIT = "stg_departure_ingestion_audit"
STAGED_COLORS = "stg_route_colors"
ETA_UPDATES = "int_departure_eta_updates"

DRIFT_METRICS = "departure_drift_metrics"
DAILY_STOPS = "daily_stop_drift_summary"
DAILY_ROUTES = "daily_route_drift_summary"
ROUTE_SCORES = "eta_trust_route_scores"
STOP_SCORES = "eta_trust_stop_scores"
HEATMAP = "eta_trust_route_stop_heatmap"

TRUST_MARTS = (ROUTE_SCORES, STOP_SCORES, HEATMAP)
MARTS = (DRIFT_METRICS, DAILY_STOPS, DAILY_ROUTES, *TRUST_MARTS)

# Timestamp columns of a raw row: fetch time, estimated departure and scheduled departure.
FETCHED_AT = "ingestion_timestamp"
ESTIMATE = "estimateddeparture"
SCHEDULED_DEPARTURE = "scheduleddeparture"
COUNTDOWN = "minutestilldeparture"


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


# Columns missing from the legacy raw schema.
STOP_METADATA_FIELDS = (
    *_fields(StringType(), "stop_display_name", "stop_group_id", "stop_group_name"),
    *_fields(
        StringType(),
        "boarding_point_id",
        "boarding_point_name",
        "boarding_point_sub_name",
    ),
    *_fields(StringType(), "stop_code", "stop_city"),
    *_fields(DoubleType(), "stop_latitude", "stop_longitude"),
    *_fields(BooleanType(), "is_station"),
)
STOP_ATTRIBUTES = ("stop_name", *(field.name for field in STOP_METADATA_FIELDS))

_RUN_FIELDS = (
    *_fields(StringType(), "run_id"),
    *_fields(TimestampType(), "ingestion_timestamp"),
    *_fields(DateType(), "ingestion_date"),
    *_fields(StringType(), "source_stop_id"),
)

RAW_SCHEMA = StructType(
    [
        *_RUN_FIELDS,
        *_fields(StringType(), "stop_id", "stop_name"),
        *STOP_METADATA_FIELDS,
        *_fields(StringType(), "trip_id", "route_id", "route_short_name"),
        *_fields(TimestampType(), SCHEDULED_DEPARTURE, ESTIMATE, "recordedtime"),
        *_fields(DoubleType(), COUNTDOWN),
        *_fields(BooleanType(), "isrealtime"),
        *_fields(TimestampType(), "response_time"),
        *_fields(StringType(), "raw_departure_json"),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

AUDIT_SCHEMA = StructType(
    [
        *_RUN_FIELDS,
        *_fields(StringType(), "request_url", "status"),
        *_fields(IntegerType(), "http_status_code"),
        *_fields(LongType(), "rows_extracted"),
        *_fields(DoubleType(), "duration_seconds"),
        *_fields(StringType(), "error_message"),
    ]
)
AUDIT_COLUMNS = tuple(AUDIT_SCHEMA.names)
SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

ROUTE_COLORS_SCHEMA = StructType(
    _fields(
        StringType(),
        "route_short_name",
        "route_group_name",
        "hex_color",
        "text_hex_color",
    )
)
