"""Queries over the feed's API responses: envelopes, the stop catalog, stops to poll and route colors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrival_stability import tables
from arrival_stability.operators import palette, polls, stops
from arrival_stability.plans import archive, colors
from arrival_stability.plans.stops import publish_stop_catalog
from arrival_stability.queries import inputs
from arrival_stability.queries.inputs import read_color_table, read_raw_table
from arrival_stability.session import new_scratch_path
from arrival_stability.sources.color_files import read_color_files
from arrival_stability.sources.dataset import read_table
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.warehouse import Warehouse


def archive_poll_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Archive valid departure responses to a landing folder and return the resulting envelopes."""
    landing = LandingFolder(
        new_scratch_path(spark, "landing"), packed=True, label=inputs.LANDING_LABEL
    )
    responses_df = read_table(spark, folder, inputs.DEPARTURE_RESPONSES)
    stop_details_df = read_table(spark, folder, inputs.STOP_DETAILS)
    return archive.archive_responses(
        responses_df, stop_details_df, landing, Warehouse.scratch(spark)
    ).envelopes


def poll_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each poll of each stop returned a valid response, and the number of attempts."""
    return polls.summarize_poll_outcomes(
        polls.validate_responses(read_table(spark, folder, inputs.DEPARTURE_RESPONSES))
    )


def stop_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest metadata for each stop group, with one row per boarding point."""
    return publish_stop_catalog(
        read_table(spark, folder, inputs.STOP_DETAILS), Warehouse.scratch(spark)
    )


def stop_list_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each stop list into one row per item, regardless of the response shape."""
    return stops.explode_stop_list_items(read_table(spark, folder, inputs.STOP_LISTS))


def stop_groups_discover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stop groups to poll, as discovered from each stop list."""
    return stops.discover_stop_groups(read_table(spark, folder, inputs.STOP_LISTS))


def stop_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configured or discovered stops to poll."""
    configured_stops_df = read_table(spark, folder, inputs.CONFIGURED_STOPS)
    return stops.get_stops_to_poll(
        configured_stops_df, read_table(spark, folder, inputs.STOP_LISTS)
    )


def export_route_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Export a color file from the feed's route groups and read it back through the color loader."""
    color_folder = new_scratch_path(spark, "route-colors")
    colors.export_route_colors(
        read_table(spark, folder, inputs.ROUTE_GROUPS), color_folder
    )
    return colors.load_route_colors(
        Warehouse.scratch(spark), read_color_files(spark, color_folder)
    )


def load_route_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Run the color loader on all newer versions of the color file and return the updated copy of the color table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(tables.ROUTE_COLORS, read_color_table(spark, folder))
    return colors.load_route_colors(
        warehouse, read_table(spark, folder, inputs.COLOR_FILES)
    )


def route_color_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the colors found by the exact-match and longest-match lookups for each route name."""
    return palette.compute_color_coverage(
        read_raw_table(spark, folder), read_color_table(spark, folder)
    )
