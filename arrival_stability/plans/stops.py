"""Publish the stop metadata and stop catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arrival_stability.operators import stops
from arrival_stability.sources.warehouse import Warehouse

STOP_METADATA = "stop_metadata"
STOP_CATALOG = "stop_catalog"


def publish_stop_catalog(
    detail_responses_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write each stop's latest metadata to a nested table (envelope format) and a flat catalog. Return the catalog."""
    metadata_df = warehouse.replace(
        STOP_METADATA, stops.get_latest_stop_metadata(detail_responses_df)
    )
    return warehouse.replace(STOP_CATALOG, stops.build_stop_catalog(metadata_df))
