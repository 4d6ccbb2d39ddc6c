"""Build the route colour file from the feed's route groups and validate it before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions import json_values as json
from arrival_stability.operators.documents import (
    get_latest_response,
    extract_result,
    filter_valid_responses,
    with_computed_once,
    with_parsed_document,
)
from arrival_stability.operators.palette import DEFAULT_COLOR, DEFAULT_TEXT_COLOR
from arrival_stability.tables import ROUTE_COLORS_SCHEMA

# Maps each colour column to its JSON key in the feed and the default to use when that key is missing.
_GROUP_FIELDS = {
    "route_group_name": ("routeGroupName", ""),
    "hex_color": ("color", DEFAULT_COLOR),
    "text_hex_color": ("textColor", DEFAULT_TEXT_COLOR),
}


def get_latest_color_file(group_responses: DataFrame) -> DataFrame:
    """Return the colour file `content` from the latest valid response as one row, or no rows if none is valid."""
    latest_response = get_latest_response(filter_valid_responses(group_responses))
    color_rows = F.flatten(
        F.transform(
            _elements_or_empty(extract_result("document")), _extract_group_colors
        )
    )
    return latest_response.select(F.to_json(color_rows).alias("content"))


def validate_color_files(versions: DataFrame) -> DataFrame:
    """Replace each file version's `content` with parsed `colors` and add an `is_good` validity flag.

    A valid file is a possibly empty JSON array of objects that all have a non-null `route_short_name`.
    """

    def parse_color_row(element: Column) -> Column:
        return F.struct(
            *(
                json.as_text(json.extract_field(element, name)).alias(name)
                for name in ROUTE_COLORS_SCHEMA.names
            )
        )

    colors = F.transform(json.array_elements("document"), parse_color_row)
    all_have_route_name = F.forall(
        "colors", lambda row: F.isnotnull(row["route_short_name"])
    )
    return (
        with_computed_once(
            with_parsed_document(versions, "content"), {"colors": colors}
        )
        .withColumn("is_good", F.coalesce(all_have_route_name, F.lit(False)))
        .drop("content", "document")
    )


def _extract_group_colors(group: Column) -> Column:
    routes = _elements_or_empty(json.extract_field(group, "routes"))
    route_names = F.flatten(
        F.transform(
            routes,
            lambda route: _elements_or_empty(json.extract_field(route, "gtfsRoutes")),
        )
    )
    color_cols = [
        F.coalesce(
            json.coalesce_identifier([json.extract_field(group, key)]), F.lit(default)
        ).alias(column)
        for column, (key, default) in _GROUP_FIELDS.items()
    ]
    return F.transform(
        F.filter(route_names, lambda name: json.is_json_type(name, "string", "number")),
        lambda name: F.struct(
            json.as_text(name).alias("route_short_name"), *color_cols
        ),
    )


def _elements_or_empty(value: Column) -> Column:
    return F.coalesce(json.array_elements(value), F.array().cast("array<variant>"))
