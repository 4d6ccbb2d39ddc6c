"""Parse landing files into the envelope header, stop metadata and departure list."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions import json_values as json
from arrival_stability.functions.text import strip_whitespace
from arrival_stability.operators.documents import (
    with_computed_once,
    with_parsed_document,
)

UNKNOWN_STOP = "unknown"

# Paths to the departure list within a response across feed versions, in order of precedence.
DEPARTURE_LIST_PATHS = (
    "departures",
    "result.departures",
    "result",
    "Result",
    "data.departures",
)


def filter_landing_files(files: DataFrame) -> DataFrame:
    """Keep JSON files in the landing root and its daily subdirectories, excluding backups and part files."""
    return files.filter(F.col("file_path").rlike(r"^([^/]*/)?[^/]*\.json\z"))


def clean_stop_name_overrides(overrides: DataFrame) -> DataFrame:
    """Trim the manual name overrides, drop blank entries and keep the last entry per polled stop."""
    return (
        overrides.select(
            "entry_no",
            strip_whitespace("stop_id").alias("source_stop_id"),
            strip_whitespace("stop_name").alias("name"),
        )
        .filter("source_stop_id != '' AND name != ''")
        .groupBy("source_stop_id")
        .agg(F.max_by("name", "entry_no").alias("override_name"))
    )


def with_name_overrides(envelopes: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Fill a missing `polled_stop_name` from the manual name overrides."""
    if overrides is None:
        return envelopes
    return (
        envelopes.join(clean_stop_name_overrides(overrides), "source_stop_id", "left")
        .withColumn("polled_stop_name", F.coalesce("polled_stop_name", "override_name"))
        .drop("override_name")
    )


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Return one row per readable file, regardless of its content. Missing or malformed fields are null."""
    texts = with_computed_once(
        filter_landing_files(files), {"text": json.preserve_number_literals("content")}
    )
    headers = with_computed_once(with_parsed_document(texts, "text"), _header_columns())
    return with_computed_once(headers, _content_columns()).drop(
        "content", "text", "document"
    )


def build_envelope_inventory(
    files: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Summarize each landing file: its header, stop name after overrides and response structure."""
    envelope_columns = {
        "source_stop_id": F.col("source_stop_id"),
        "stop_name": F.col("polled_stop_name"),
        "fetch_timestamp": F.col("fetch_timestamp"),
        "has_metadata": F.coalesce(json.object_size("metadata"), F.lit(0)) > 0,
        "list_path": F.col("list_path"),
        "departures": F.array_size("departure_list"),
    }
    return with_name_overrides(parse_envelopes(files), overrides).select(
        "file_path",
        "is_envelope",
        *(
            F.when(F.col("is_envelope"), value).alias(name)
            for name, value in envelope_columns.items()
        ),
    )


@cache
def _header_columns() -> dict[str, Column]:
    def get_field(path: str) -> Column:
        return json.extract_field("document", path)

    candidate_paths = [
        F.when(json.has_field("document", f"api_response.{path}"), path)
        for path in DEPARTURE_LIST_PATHS
    ]
    return {
        "file_bytes": F.octet_length("text"),
        "is_envelope": json.is_object("document"),
        "source_stop_id": F.coalesce(
            json.coalesce_identifier([get_field("stop_id")]), F.lit(UNKNOWN_STOP)
        ),
        "polled_stop_name": json.coalesce_identifier([get_field("stop_name")]),
        "sent_fetch_time": get_field("fetch_timestamp"),
        "metadata": get_field("stop_metadata"),
        "sent_response_time": get_field("api_response.time"),
        "response_stop": get_field("api_response.stop"),
        "list_path": F.coalesce(*candidate_paths),
    }


@cache
def _content_columns() -> dict[str, Column]:
    path = F.concat(F.lit("$.api_response."), "list_path")
    departures = F.try_variant_get("document", path, "array<variant>")
    is_empty = json.is_empty(F.try_variant_get("document", path, "variant"))
    # The fetch time determines the raw table's date partition, so strings must fall in the same range as epoch values.
    fetch_time = json.as_time(F.col("sent_fetch_time"))
    return {
        "fetch_timestamp": F.when(
            F.unix_seconds(fetch_time).between(*json.EPOCH_RANGE), fetch_time
        ),
        "response_time": json.as_time(F.col("sent_response_time")),
        "departure_list": F.coalesce(
            departures, F.when(is_empty, F.array().cast("array<variant>"))
        ),
    }
