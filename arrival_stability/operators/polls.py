"""Validate the feed's departure responses and wrap them in JSON envelopes for ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions import json_values as json
from arrival_stability.functions.clock import to_utc_timestamp_ntz
from arrival_stability.operators.documents import HTTP_OK, with_parsed_document
from arrival_stability.operators.ranking import last_per_group
from arrival_stability.operators.stops import with_stop_metadata_as_of
from arrival_stability.session import materialize
from arrival_stability.tables import FAILED, SUCCESS


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add an `error_message` column that is null for valid responses."""
    status = F.col("http_status")
    error_message = (
        F.when(F.isnull(status), "No answer.")
        .when(status != HTTP_OK, F.format_string("HTTP status %d.", status))
        .when(~json.is_object("document"), "The body is not one JSON object.")
    )
    return (
        with_parsed_document(responses, "body")
        .withColumn("error_message", error_message)
        .drop("document")
    )


def summarize_poll_outcomes(validated_responses: DataFrame) -> DataFrame:
    """Return the attempt count and status per stop and poll, with the last error if every attempt failed."""
    succeeded = F.bool_or(F.isnull("error_message"))
    return validated_responses.groupBy("stop_id", "fetched_at").agg(
        F.count("*").alias("attempts"),
        F.when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
        F.when(~succeeded, F.max_by("error_message", "response_id")).alias(
            "error_message"
        ),
    )


def build_envelopes(
    validated_responses: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Build one envelope per stop and second from the latest valid response, with stop metadata as of the fetch."""
    fetched_at_utc = to_utc_timestamp_ntz("fetched_at")
    file_path = F.concat(
        F.date_format(fetched_at_utc, "yyyy-MM-dd/HH-mm-ss_"), "stop_id", F.lit(".json")
    )
    valid_responses = validated_responses.filter("error_message IS NULL").withColumn(
        "file_path", file_path
    )
    latest_responses = materialize(
        last_per_group(valid_responses, ["file_path"], ["response_id"])
    )

    stop_name = F.col("stop_metadata.stop_group_name").alias("stop_name")
    fetch_timestamp = F.date_format(
        fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
    ).alias("fetch_timestamp")
    json_options = {"ignoreNullFields": "false"}
    # Embed the body as raw text so that the archive preserves the feed's response verbatim.
    content = F.format_string(
        '%s,"stop_metadata":%s,"api_response":%s}',
        F.regexp_replace(
            F.to_json(F.struct(fetch_timestamp, "stop_id", stop_name), json_options),
            r"\}\z",
            "",
        ),
        F.coalesce(F.to_json("stop_metadata", json_options), F.lit("{}")),
        "body",
    )
    return with_stop_metadata_as_of(
        latest_responses, detail_responses, "stop_id", "fetched_at"
    ).select(
        "file_path",
        "response_id",
        "stop_id",
        F.col("fetched_at").alias("fetch_timestamp"),
        stop_name,
        F.coalesce(F.array_size("stop_metadata.boarding_points"), F.lit(0)).alias(
            "boarding_points"
        ),
        content.alias("content"),
    )
