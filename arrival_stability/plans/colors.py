"""Export route colors from the feed to the color file, and load that file into the color table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.operators.route_groups import (
    validate_color_files,
    get_latest_color_file,
)
from arrival_stability.session import materialize
from arrival_stability.sources.color_files import add_color_file
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.tables import ROUTE_COLORS, ROUTE_COLORS_SCHEMA

log = logging.getLogger(__name__)


def export_route_colors(group_responses: DataFrame, folder: str) -> None:
    """Publish the color file from the latest valid response. If there is none, the previous file stays current."""
    add_color_file(get_latest_color_file(group_responses), folder)


def load_route_colors(
    warehouse: Warehouse, file_versions: DataFrame | None
) -> DataFrame:
    """Overwrite the color table with the latest valid version of the file and return the table.

    Invalid versions are logged and skipped. The table is always created if it does not exist.
    """
    warehouse.ensure(ROUTE_COLORS, ROUTE_COLORS_SCHEMA)
    if file_versions is not None:
        validated = materialize(validate_color_files(file_versions))
        for rejected in (
            validated.filter("NOT is_good").select("version_no").toLocalIterator()
        ):
            log.warning(
                "Colour file %s is not a JSON array of named routes and was ignored.",
                rejected.version_no,
            )
        latest = validated.filter("is_good").orderBy(F.desc("version_no")).limit(1)
        if not latest.isEmpty():
            warehouse.replace(ROUTE_COLORS, latest.select(F.inline("colors")))
    return warehouse.read(ROUTE_COLORS)
