"""Transform landing files into typed raw rows, audit rows and validation errors.

Each file is accepted or rejected as a whole. Its departures are validated while they are still an array
in the file's row, so that decision needs no shuffle.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions import json_values as json
from arrival_stability.functions.clock import to_utc_date
from arrival_stability.operators.documents import MAX_DOCUMENT_BYTES, with_computed_once
from arrival_stability.operators.envelopes import parse_envelopes, with_name_overrides
from arrival_stability.tables import (
    AUDIT_SCHEMA,
    COUNTDOWN,
    ESTIMATE,
    FAILED,
    FETCHED_AT,
    RAW_COLUMNS,
    SCHEDULED_DEPARTURE,
    SUCCESS,
)

# Aliases for each departure field across feed versions, in order of precedence.
FIELD_ALIASES = {
    "stop_id": ("stop_id", "stopId"),
    "stop_name": ("stop_name", "stopName"),
    "trip_id": ("trip_id", "tripId", "trip.trip_id", "trip.tripId", "trip.id"),
    "route_id": ("route_id", "routeId", "route.route_id", "route.routeId", "route.id"),
    "route_short_name": (
        "route_short_name",
        "routeShortName",
        "headsign",
        "route.route_short_name",
        "route.routeShortName",
        "route.short_name",
        "route.shortName",
        "route.route_id",
        "route.id",
    ),
    SCHEDULED_DEPARTURE: ("scheduledDeparture", "scheduled_departure", "scheduled"),
    ESTIMATE: ("estimatedDeparture", "estimated_departure", "expected"),
    "recordedtime": ("recordedTime", "recorded_time"),
    COUNTDOWN: ("minutesTillDeparture", "minutes_till_departure", "mins"),
    "isrealtime": ("isRealTime", "is_real_time", "is_monitored"),
}
# Additional aliases, looked up in the departure's `stop` object or, if it has none, the response's.
STOP_OBJECT_ALIASES = {"stop_id": ("stop_id", "id"), "stop_name": ("stop_name", "name")}

_IDENTIFIER_FIELDS = ("stop_id", "stop_name", "trip_id", "route_id", "route_short_name")

# Fields that can fail validation, each mapped to a (parser, is_invalid) pair.
_TIME = (json.as_time, json.is_invalid_time)
_NUMBER = (json.as_number, json.is_invalid_number)
_DEPARTURE_VALIDATORS = {
    SCHEDULED_DEPARTURE: _TIME,
    ESTIMATE: _TIME,
    "recordedtime": _TIME,
    COUNTDOWN: _NUMBER,
}
_COORDINATE_FIELDS = {"stop_latitude": "latitude", "stop_longitude": "longitude"}
_FIELD_VALIDATORS = {
    **_DEPARTURE_VALIDATORS,
    **dict.fromkeys(_COORDINATE_FIELDS, _NUMBER),
}
NON_OBJECT_ERROR_FIELD = "departure"


@dataclass(frozen=True)
class IngestionRun:
    """A single ingestion run. Its `time` is the fallback for envelopes without a fetch time."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    time: datetime = field(default_factory=lambda: datetime.now(UTC))


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per readable file, with typed `departures` and an `error_message` if it is rejected."""
    envelopes = with_computed_once(
        parse_envelopes(files),
        {"stop_group": _parse_stop_group(), "points": _parse_boarding_points()},
    )
    return with_computed_once(
        envelopes, {"departures": _parse_and_validate_departures()}
    ).select(
        "file_path",
        "source_stop_id",
        "polled_stop_name",
        "fetch_timestamp",
        "response_time",
        "stop_group",
        "departures",
        _file_error_message().alias("error_message"),
    )


def flatten_departures(
    validated_files: DataFrame, run: IngestionRun, overrides: DataFrame | None = None
) -> DataFrame:
    """Explode accepted files into raw rows, with `file_path` and `departure_no` as the leading columns."""
    accepted_departures = F.posexplode(
        F.when(F.isnull("error_message"), F.col("departures"))
    )
    exploded = with_name_overrides(validated_files, overrides).select(
        "*", accepted_departures.alias("place", "departure")
    )
    run_columns = {
        "run_id": F.lit(run.id),
        FETCHED_AT: resolve_fetch_time(run),
        "ingestion_date": to_utc_date(resolve_fetch_time(run)),
    }
    return exploded.withColumns({**run_columns, **_departure_fields()}).selectExpr(
        "file_path", "departure_no", *RAW_COLUMNS
    )


def resolve_fetch_time(run: IngestionRun) -> Column:
    """Return a validated file's fetch time, falling back to the run time."""
    return F.coalesce("fetch_timestamp", F.lit(run.time))


def build_audit_rows(
    validated_files: DataFrame, run: IngestionRun, origin: str
) -> DataFrame:
    """Build one audit row per file. `origin` is the landing directory as it should appear in `request_url`."""
    is_accepted = F.isnull("error_message")
    columns = {
        "run_id": F.lit(run.id),
        "ingestion_timestamp": F.lit(run.time),
        "ingestion_date": to_utc_date(F.lit(run.time)),
        "request_url": F.concat(F.lit(f"{origin}/"), "source_stop_id"),
        "status": F.when(is_accepted, SUCCESS).otherwise(FAILED),
        "rows_extracted": F.when(is_accepted, F.array_size("departures")).otherwise(0),
        **dict.fromkeys(["http_status_code", "duration_seconds"], F.lit(None)),
    }
    return validated_files.withColumns(columns).select(
        *(F.col(c.name).cast(c.dataType) for c in AUDIT_SCHEMA)
    )


def list_departure_errors(validated_files: DataFrame) -> DataFrame:
    """Return one row per departure and field that failed validation, with the invalid value if it is a string."""
    return (
        validated_files.select(
            "file_path", F.posexplode("departures.faults").alias("place", "faults")
        )
        .select(
            "file_path", (F.col("place") + 1).alias("departure_no"), F.inline("faults")
        )
        .filter(
            F.col("field_name").isin(NON_OBJECT_ERROR_FIELD, *_DEPARTURE_VALIDATORS)
        )
    )


# These large expressions take a second or two to build in Python, so they are cached across batches.


@cache
def _parse_stop_group() -> Column:
    """Parse the polled stop's group-level attributes from the envelope metadata, accepting either key alias."""
    metadata = F.col("metadata")
    return F.struct(
        _name(metadata, "stop_group_id", "id").alias("id"),
        _name(metadata, "stop_group_name", "name").alias("name"),
        _name(metadata, "stop_code", "stopCode").alias("code"),
        _name(metadata, "city").alias("city"),
        json.as_flag(
            json.coalesce_present(_get_members(metadata, "is_station", "isStation"))
        ).alias("is_station"),
        json.extract_struct(metadata, _COORDINATE_FIELDS.values()).alias("location"),
    )


@cache
def _parse_boarding_points() -> Column:
    def parse_point(point: Column) -> Column:
        return F.struct(
            _name(point, "id").alias("id"),
            _name(point, "name").alias("name"),
            _name(point, "sub_name", "subName").alias("sub_name"),
            _name(point, "stop_code", "stopCode").alias("code"),
            json.extract_struct(point, _COORDINATE_FIELDS.values()).alias("location"),
        )

    raw_points = json.coalesce_non_empty(
        *_get_members(F.col("metadata"), "boarding_points", "boardingPoints")
    )
    return F.transform(json.array_elements(raw_points), parse_point)


@cache
def _parse_and_validate_departures() -> Column:
    """Parse and validate departures in steps, each adding struct fields that later steps can reuse."""
    steps = (
        _unpack_departure,
        _resolve_identifiers,
        _match_boarding_point,
        _select_values_to_validate,
        _parse_selected_values,
        _add_validation_errors,
    )
    return reduce(F.transform, steps, F.col("departure_list"))


def _unpack_departure(sent: Column) -> Column:
    departure_stop = json.extract_field(sent, "stop")
    stop = F.when(json.object_size(departure_stop) > 0, departure_stop).otherwise(
        F.col("response_stop")
    )
    return F.struct(
        sent.alias("sent"),
        json.extract_struct(sent, chain(*FIELD_ALIASES.values())).alias("members"),
        json.extract_struct(stop, chain(*STOP_OBJECT_ALIASES.values())).alias(
            "stop_members"
        ),
    )


def _resolve_identifiers(departure: Column) -> Column:
    resolved = departure.withField(
        "isrealtime",
        json.as_flag(json.coalesce_present(_get_alias_values(departure, "isrealtime"))),
    )
    for name in _IDENTIFIER_FIELDS:
        resolved = resolved.withField(
            name, json.coalesce_identifier(_get_alias_values(departure, name))
        )
    return resolved


def _match_boarding_point(departure: Column) -> Column:
    matches = F.filter("points", lambda point: point["id"] == departure["stop_id"])
    return departure.withField("point", F.try_element_at(matches, F.lit(-1)))


def _select_values_to_validate(departure: Column) -> Column:
    """Select the raw values. Stop group coordinates apply only if no point matched, not if it lacks coordinates."""
    location = F.coalesce(departure["point"]["location"], "stop_group.location")
    raw_values = F.struct(
        *(
            json.coalesce_present(_get_alias_values(departure, name)).alias(name)
            for name in _DEPARTURE_VALIDATORS
        ),
        *(location[key].alias(name) for name, key in _COORDINATE_FIELDS.items()),
    )
    return departure.withField("picked", raw_values).dropFields(
        "members", "stop_members"
    )


def _parse_selected_values(departure: Column) -> Column:
    raw_values = departure["picked"]
    for name, (parse, _) in _FIELD_VALIDATORS.items():
        departure = departure.withField(name, parse(raw_values[name]))
    return departure


def _add_validation_errors(departure: Column) -> Column:
    def build_error(name: str, value: Column, has_error: Column) -> Column:
        return F.when(
            has_error,
            F.struct(
                F.lit(name).alias("field_name"),
                json.only_string(value).alias("bad_text"),
            ),
        )

    errors = [
        build_error(
            NON_OBJECT_ERROR_FIELD,
            departure["sent"],
            ~json.is_object(departure["sent"]),
        )
    ]
    for name, (_, is_invalid) in _FIELD_VALIDATORS.items():
        raw_value = departure["picked"][name]
        errors.append(
            build_error(name, raw_value, is_invalid(raw_value, departure[name]))
        )
    return departure.withField("faults", F.array_compact(F.array(*errors))).dropFields(
        "picked"
    )


@cache
def _file_error_message() -> Column:
    first_invalid_field = F.get(F.flatten("departures.faults"), 0)["field_name"]
    has_invalid_response_time = json.is_invalid_time(
        F.col("sent_response_time"), F.col("response_time")
    )
    return (
        F.when(F.isnull("file_bytes"), "The file vanished before it could be read.")
        .when(
            ~F.col("is_envelope") & (F.col("file_bytes") > MAX_DOCUMENT_BYTES),
            "The file is too large to parse.",
        )
        .when(~F.col("is_envelope"), "The file is not one JSON object.")
        .when(
            json.is_invalid_time(F.col("sent_fetch_time"), F.col("fetch_timestamp")),
            "Invalid fetch time.",
        )
        .when(F.isnull("departures"), "The departures are not a list.")
        .when(
            has_invalid_response_time & (F.array_size("departures") > 0),
            "Invalid response time.",
        )
        .otherwise(F.concat(F.lit("Invalid "), first_invalid_field, F.lit(".")))
    )


@cache
def _departure_fields() -> dict[str, Column]:
    point = F.col("departure.point")
    stop_id = F.col("departure.stop_id")
    group_name = F.coalesce("stop_group.name", "polled_stop_name")
    platform_name = F.concat(group_name, F.lit(" ("), point["sub_name"], F.lit(")"))
    return {
        **{
            name: F.col(f"departure.{name}")
            for name in (*FIELD_ALIASES, *_COORDINATE_FIELDS)
        },
        "departure_no": F.col("place") + 1,
        "stop_name": F.coalesce("departure.stop_name", group_name),
        "stop_display_name": F.coalesce(
            point["name"], platform_name, group_name, "departure.stop_name"
        ),
        "stop_group_id": F.col("stop_group.id"),
        "stop_group_name": group_name,
        "boarding_point_id": F.when(
            F.isnotnull(point) | stop_id.contains(":"), stop_id
        ),
        "boarding_point_name": point["name"],
        "boarding_point_sub_name": point["sub_name"],
        "stop_code": F.coalesce(point["code"], "stop_group.code"),
        "stop_city": F.col("stop_group.city"),
        "is_station": F.col("stop_group.is_station"),
        "raw_departure_json": json.as_json("departure.sent"),
    }


def _get_alias_values(departure: Column, name: str) -> list[Column]:
    """Return an unpacked departure's value for each alias of a field."""
    departure_fields = departure["members"]
    stop_fields = departure["stop_members"]
    return [
        *(json.field(departure_fields, path) for path in FIELD_ALIASES[name]),
        *(json.field(stop_fields, path) for path in STOP_OBJECT_ALIASES.get(name, ())),
    ]


def _name(value: Column, *keys: str) -> Column:
    return json.coalesce_identifier(_get_members(value, *keys))


def _get_members(value: Column, *keys: str) -> list[Column]:
    return [json.extract_field(value, key) for key in keys]
