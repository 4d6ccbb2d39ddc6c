"""Streaming jobs derived directly from raw rows: distinct observations, the departure board and route windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arrival_stability.functions.clock import to_utc_date
from arrival_stability.operators import live
from arrival_stability.operators.history import OBSERVATION_KEY
from arrival_stability.session import materialize
from arrival_stability.sources.daily_table import DailyTable, collect_distinct_days
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import FETCHED_AT

OBSERVATIONS = "distinct_observations"
BOARD = "departure_board"
ROUTE_WINDOWS = "route_windows"


def stream_distinct_observations(
    raw: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Deduplicate and append observations. Duplicates share a fetch date, so only that partition is scanned."""

    def insert_new_observations(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = materialize(
            batch_df.distinct().withColumn("fetch_date", to_utc_date(FETCHED_AT))
        )
        DailyTable.open(
            warehouse, OBSERVATIONS, "fetch_date", deduplicated_df.schema
        ).insert_missing(deduplicated_df, OBSERVATION_KEY)

    return schedule.start(raw.select(*OBSERVATION_KEY), insert_new_observations)


def stream_departure_board(
    raw: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain the latest estimate for each departure. An out-of-order row only widens the departure's range."""

    def merge_into_board(batch_df: DataFrame, _: int) -> None:
        new_entries = materialize(live.build_board_entries(batch_df))
        board_table = DailyTable.open(
            warehouse, BOARD, "scheduled_date", new_entries.schema
        )
        days = collect_distinct_days(new_entries, "scheduled_date")
        board_table.replace_days(
            live.merge_board_entries(new_entries.unionByName(board_table.read(days))),
            days,
        )

    return schedule.start(raw, merge_into_board)


def stream_route_windows(
    raw: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain 30-minute window aggregates per route. Spark's state store holds 48 rows per route and day."""

    def upsert_windows(batch_df: DataFrame, _: int) -> None:
        updated_windows = materialize(
            batch_df.withColumn("window_date", to_utc_date("window_start"))
        )
        windows_table = DailyTable.open(
            warehouse, ROUTE_WINDOWS, "window_date", updated_windows.schema
        )
        windows_table.upsert(updated_windows, ["window_start", "route_short_name"])

    return schedule.start(
        live.aggregate_route_windows(raw), upsert_windows, output_mode="update"
    )
