"""Strict parsing of JSON string columns, evaluated once per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions import json_values as json

HTTP_OK = 200
# Spark's size limit for a single VARIANT value.
MAX_DOCUMENT_BYTES = 128 * 1024 * 1024


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a projected expression into every downstream filter and lambda that uses it. Generator
    output is never inlined, so the columns are emitted by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def with_parsed_document(df: DataFrame, text_col: str) -> DataFrame:
    """Parse `text_col` into a VARIANT `document` column, which is null unless the text is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is
    wrapped in an array with its length as a sentinel, which must parse as the second element. The session
    is also configured so that the last duplicate key wins; by default such documents are rejected.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    length = F.octet_length(text_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text_col, F.lit(","), length, F.lit("]"))
    )
    is_single_value = F.try_variant_get("_listed", "$[1]", "string") == length
    document = F.when(is_single_value, F.try_variant_get("_listed", "$[0]", "variant"))
    return with_computed_once(
        with_computed_once(df, {"_listed": wrapped}), {"document": document}
    ).drop("_listed")


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Keep HTTP 200 responses whose body is a single JSON object, and add the parsed `document`."""
    ok_responses = responses.filter(F.col("http_status") == HTTP_OK)
    return with_parsed_document(ok_responses, "body").filter(json.is_object("document"))


def get_latest_response(responses: DataFrame) -> DataFrame:
    """Return the latest response, if any. Each task emits only its own latest row."""
    return responses.orderBy(F.desc("fetched_at"), F.desc("response_id")).limit(1)


def extract_result(document_col: str) -> Column:
    """Extract the payload of a catalogue response from `result` or `Result`."""
    return json.coalesce_non_empty(
        json.extract_field(document_col, "result"),
        json.extract_field(document_col, "Result"),
    )
