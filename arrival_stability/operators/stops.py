"""Parse stop metadata history from the feed and determine which stops to poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions import json_values as json
from arrival_stability.functions.text import strip_whitespace
from arrival_stability.operators.documents import (
    get_latest_response,
    extract_result,
    filter_valid_responses,
    with_computed_once,
)
from arrival_stability.operators.ranking import last_per_group
from arrival_stability.operators.timeline import join_as_of
from arrival_stability.session import materialize
from arrival_stability.tables import FETCHED_AT

MAX_DISCOVERED_STOPS = 150

# JSON keys that different feed versions use for a stop list's items and an item's id, in order of precedence.
ITEM_KEYS = ("result", "results", "routes", "stops", "data")
ID_KEYS = ("stop_id", "id")

# Stop metadata fields: output name -> (JSON path in the feed, parser for the accepted JSON types).
_LOCATION_FIELDS = {
    "is_accessible": ("isAccessible", json.only_boolean),
    "latitude": ("location.latitude", json.only_number),
    "longitude": ("location.longitude", json.only_number),
}
_GROUP_FIELDS = {
    "stop_group_id": ("id", json.only_text),
    "stop_group_name": ("name", json.only_text),
    "stop_code": ("stopCode", json.only_text),
    "url": ("url", json.only_text),
    "city": ("city", json.only_text),
    "is_station": ("isStation", json.only_boolean),
    **_LOCATION_FIELDS,
}
_BOARDING_POINT_FIELDS = {
    "id": ("id", json.only_text),
    "name": ("name", json.only_text),
    "sub_name": ("subName", json.only_text),
    "stop_code": ("stopCode", json.only_text),
    "url": ("url", json.only_text),
    **_LOCATION_FIELDS,
}


def parse_stop_metadata(detail_responses: DataFrame) -> DataFrame:
    """Parse each response with a non-empty result into the nested `stop_metadata` struct used in envelopes."""
    results = with_computed_once(
        _parse_documents(detail_responses), {"result": extract_result("document")}
    )
    point_objects = F.filter(
        json.array_elements(json.extract_field("result", "boardingPoints")),
        json.is_object,
    )
    boarding_points = F.coalesce(
        F.transform(
            point_objects, lambda point: _parse_struct(point, _BOARDING_POINT_FIELDS)
        ),
        F.array(),
    )
    return results.filter(json.object_size("result") > 0).select(
        "stop_id",
        "fetched_at",
        "response_id",
        _parse_struct(F.col("result"), _GROUP_FIELDS)
        .withField("boarding_points", boarding_points)
        .alias("stop_metadata"),
    )


def get_latest_stop_metadata(detail_responses: DataFrame) -> DataFrame:
    """Return the latest metadata for each stop as a nested struct."""
    return last_per_group(
        parse_stop_metadata(detail_responses),
        ["stop_id"],
        ["fetched_at", "response_id"],
    )


def build_stop_catalog(latest_metadata: DataFrame) -> DataFrame:
    """Flatten `get_latest_stop_metadata` output to one row per boarding point. Stops with none get `point_no` 0."""
    exploded_points = F.posexplode_outer("stop_metadata.boarding_points").alias(
        "place", "point"
    )
    return latest_metadata.select("*", exploded_points).select(
        "stop_id",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("point_no"),
        "fetched_at",
        *(f"stop_metadata.{name}" for name in _GROUP_FIELDS),
        *(
            F.col(f"point.{name}").alias(f"point_{name}")
            for name in _BOARDING_POINT_FIELDS
        ),
    )


def with_stop_metadata_as_of(
    events: DataFrame, detail_responses: DataFrame, stop_col: str, time_col: str
) -> DataFrame:
    """Add the `stop_metadata` in effect at each event's time, along with its fetch time as `described_at`."""
    versions = last_per_group(
        parse_stop_metadata(detail_responses),
        ["stop_id", "fetched_at"],
        ["response_id"],
    )
    renamed_versions = versions.select(
        F.col("stop_id").alias(stop_col),
        F.col("fetched_at").alias("described_at"),
        "stop_metadata",
    )
    return join_as_of(
        events, materialize(renamed_versions), stop_col, time_col, "described_at"
    )


def find_missing_stop_metadata(
    raw: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Look up point-in-time metadata for each stop and poll that was ingested without it."""
    polls_without_metadata = materialize(
        raw.filter("stop_group_id IS NULL")
        .groupBy("source_stop_id", "stop_id", FETCHED_AT)
        .agg(F.count("*").alias("row_count"))
    )
    matching_points = F.filter(
        "stop_metadata.boarding_points", lambda point: point["id"] == F.col("stop_id")
    )

    def resolve_coordinate(name: str) -> Column:
        return F.when(F.isnull("point"), F.col(f"stop_metadata.{name}")).otherwise(
            F.col(f"point.{name}")
        )

    return (
        with_stop_metadata_as_of(
            polls_without_metadata, detail_responses, "source_stop_id", FETCHED_AT
        )
        .withColumn("point", F.try_element_at(matching_points, F.lit(-1)))
        .select(
            *polls_without_metadata.columns,
            "described_at",
            "stop_metadata.stop_group_id",
            "stop_metadata.stop_group_name",
            F.col("stop_metadata.city").alias("stop_city"),
            F.col("point.name").alias("boarding_point_name"),
            resolve_coordinate("latitude").alias("stop_latitude"),
            resolve_coordinate("longitude").alias("stop_longitude"),
        )
    )


def fill_stop_metadata(raw: DataFrame, missing_metadata: DataFrame) -> DataFrame:
    """Return all raw rows with nulls backfilled from `find_missing_stop_metadata`. Existing values are never overwritten."""
    join_key = ["source_stop_id", "stop_id", FETCHED_AT]
    fill_columns = missing_metadata.drop(*join_key, "row_count", "described_at").columns
    fill_values = missing_metadata.filter("described_at IS NOT NULL").select(
        F.struct(*join_key).alias("_gap"), F.struct(*fill_columns).alias("_fill")
    )
    return (
        raw.join(
            fill_values,
            (F.struct(*join_key) == F.col("_gap")) & F.isnull("stop_group_id"),
            "left",
        )
        .withColumns({name: F.coalesce(name, f"_fill.{name}") for name in fill_columns})
        .drop("_gap", "_fill")
    )


def parse_stop_lists(list_responses: DataFrame) -> DataFrame:
    """Parse each valid stop list's `items`: the first array under `ITEM_KEYS`, or else the first object's values."""
    item_arrays = [
        json.array_elements(json.extract_field("document", key)) for key in ITEM_KEYS
    ]

    # VARIANT sorts object keys, so the original value order has to be read from the JSON text.
    raw_fields = F.from_json("body", ", ".join(f"{key} string" for key in ITEM_KEYS))
    item_objects = [
        F.when(json.is_object(json.extract_field("document", key)), raw_fields[key])
        for key in ITEM_KEYS
    ]
    parsed = with_computed_once(
        _parse_documents(list_responses),
        {
            "listed": F.coalesce(*item_arrays),
            "keyed": F.from_json(F.coalesce(*item_objects), "map<string,variant>"),
        },
    )
    return parsed.select(
        "response_id",
        "fetched_at",
        F.coalesce("listed", _object_values("keyed")).alias("items"),
    )


def explode_stop_list_items(list_responses: DataFrame) -> DataFrame:
    """Explode valid stop lists to one row per item, numbered in document order, with its id and name if present."""
    return (
        parse_stop_lists(list_responses)
        .select("response_id", F.posexplode("items").alias("place", "item"))
        .select(
            "response_id",
            (F.col("place") + 1).alias("item_no"),
            _extract_item_id(F.col("item")).alias("stop_id"),
            json.coalesce_identifier([json.extract_field("item", "name")]).alias(
                "stop_name"
            ),
        )
    )


def discover_stop_groups(
    list_responses: DataFrame, max_stops: int = MAX_DISCOVERED_STOPS
) -> DataFrame:
    """Return the first `max_stops` distinct stop groups in each stop list, numbered in order of appearance."""
    return (
        _extract_stop_groups(list_responses, max_stops)
        .select("response_id", F.posexplode("groups").alias("place", "stop_group_id"))
        .select("response_id", "stop_group_id", (F.col("place") + 1).alias("group_no"))
    )


def clean_configured_stop_ids(configured_stops: DataFrame) -> DataFrame:
    """Trim the manually configured stop ids and drop blank ones."""
    return configured_stops.select(strip_whitespace("stop_id").alias("stop_id")).filter(
        "stop_id != ''"
    )


def get_stops_to_poll(
    configured_stops: DataFrame,
    list_responses: DataFrame,
    max_stops: int = MAX_DISCOVERED_STOPS,
) -> DataFrame:
    """Return the union of the configured stops and the stop groups from the latest stop list that has any."""
    latest_response = get_latest_response(
        _extract_stop_groups(list_responses, max_stops).filter(
            F.array_size("groups") > 0
        )
    )
    all_stops = (
        clean_configured_stop_ids(configured_stops)
        .withColumn("by_hand", F.lit(True))
        .unionByName(
            latest_response.select(
                F.explode("groups").alias("stop_id"), F.lit(False).alias("by_hand")
            )
        )
    )
    return all_stops.groupBy("stop_id").agg(
        F.bool_or("by_hand").alias("is_configured"),
        F.bool_or(~F.col("by_hand")).alias("is_discovered"),
    )


def _parse_documents(responses: DataFrame) -> DataFrame:
    preprocessed = with_computed_once(
        responses, {"text": json.preserve_number_literals("body")}
    )
    return filter_valid_responses(
        preprocessed.drop("body").withColumnRenamed("text", "body")
    )


def _extract_stop_groups(list_responses: DataFrame, max_stops: int) -> DataFrame:
    group_ids = F.transform(
        "items", lambda item: F.substring_index(_extract_item_id(item), ":", 1)
    )
    distinct_group_ids = F.slice(
        F.array_distinct(F.array_compact(group_ids)), 1, max_stops
    )
    return with_computed_once(
        parse_stop_lists(list_responses), {"groups": distinct_group_ids}
    ).drop("items")


def _extract_item_id(item: Column) -> Column:
    """Return the first id that is a non-empty string or a non-zero number."""
    candidate_ids = (json.extract_field(item, key) for key in ID_KEYS)
    return json.coalesce_identifier(
        F.when(~json.is_zero(value), value) for value in candidate_ids
    )


def _object_values(map_col: str) -> Column:
    """Return a parsed JSON object's values in order. A duplicate key keeps its first position and its last value."""
    keys = F.map_keys(map_col)
    values = F.map_values(map_col)
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(values, -F.array_position(F.reverse(keys), key).cast("int"))

    return F.when(F.array_size(distinct_keys) == F.array_size(keys), values).otherwise(
        F.transform(distinct_keys, get_last_value)
    )


def _parse_struct(value: Column, fields: dict) -> Column:
    return F.struct(
        *(
            parser(json.extract_field(value, path)).alias(name)
            for name, (path, parser) in fields.items()
        )
    )
