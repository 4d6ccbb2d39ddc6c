"""Transformations used by the streaming jobs: departure board, alerts, route windows and polling sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.functions.clock import (
    exact_minutes_between,
    minutes_between,
    seconds_between,
    to_utc_date,
)
from arrival_stability.operators.series import SERIES_KEY, filter_complete_snapshots
from arrival_stability.operators.timeline import slice_number, with_previous_value
from arrival_stability.tables import ESTIMATE, FETCHED_AT, SCHEDULED_DEPARTURE

BOARD_KEY = ("stop_id", "trip_id", "scheduled_date")
ALERT_JUMP_MINUTES = 3
ALERT_GAP_MINUTES = 60
WINDOW_MINUTES = 30
SESSION_GAP_MINUTES = 5


def build_board_entries(raw: DataFrame) -> DataFrame:
    """Return the most recent estimate for each departure, with its minimum and maximum estimates."""
    entries = filter_complete_snapshots(raw).withColumns(
        {
            "scheduled_date": to_utc_date(SCHEDULED_DEPARTURE),
            "as_of": F.col(FETCHED_AT),
            "scheduled_departure": F.col(SCHEDULED_DEPARTURE),
            **dict.fromkeys(
                ["estimated_departure", "earliest_estimate", "latest_estimate"],
                F.col(ESTIMATE),
            ),
        }
    )
    return merge_board_entries(entries)


def merge_board_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per departure. The result is unaffected by input order or duplicates."""
    latest_entry = F.max(
        F.struct(
            "as_of", "estimated_departure", "scheduled_departure", "route_short_name"
        )
    )
    return (
        entries.groupBy(*BOARD_KEY)
        .agg(
            latest_entry.alias("newest"),
            F.min("earliest_estimate").alias("earliest_estimate"),
            F.max("latest_estimate").alias("latest_estimate"),
        )
        .select(*BOARD_KEY, "newest.*", "earliest_estimate", "latest_estimate")
    )


def get_max_estimate_per_poll(observations: DataFrame) -> DataFrame:
    """Return the maximum estimate per series and fetch time."""
    return observations.groupBy(*SERIES_KEY, FETCHED_AT).agg(
        F.max(ESTIMATE).alias(ESTIMATE)
    )


def detect_jump_alerts(
    observations: DataFrame, jump_minutes: float = ALERT_JUMP_MINUTES
) -> DataFrame:
    """Return polls whose estimate changed by at least `jump_minutes` since the previous poll, if it was recent."""
    polls = with_previous_value(
        get_max_estimate_per_poll(observations),
        SERIES_KEY,
        FETCHED_AT,
        F.struct(FETCHED_AT, ESTIMATE),
        "previous",
    )
    deltas = polls.select(
        *SERIES_KEY,
        F.col(FETCHED_AT).alias("fetched_at"),
        F.col(f"previous.{FETCHED_AT}").alias("previous_fetched_at"),
        minutes_between(ESTIMATE, f"previous.{ESTIMATE}").alias("jump_minutes"),
    )
    is_recent = (
        exact_minutes_between("fetched_at", "previous_fetched_at") <= ALERT_GAP_MINUTES
    )
    return deltas.filter(is_recent & (F.abs("jump_minutes") >= jump_minutes))


def aggregate_route_windows(
    raw: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Aggregate row counts, real-time coverage and schedule offsets per route and tumbling fetch-time window."""
    offset_seconds = seconds_between(ESTIMATE, SCHEDULED_DEPARTURE)
    windows = raw.groupBy(
        F.window(FETCHED_AT, f"{window_minutes} minutes"), "route_short_name"
    ).agg(
        F.count("*").alias("snapshot_rows"),
        F.count_if("isrealtime").alias("real_time_rows"),
        F.count_if(F.isnull(ESTIMATE)).alias("missing_estimates"),
        (F.avg(offset_seconds) / 60).alias("avg_offset_minutes"),
        (F.max(offset_seconds) / 60).alias("max_offset_minutes"),
    )
    return windows.select(
        F.col("window.start").alias("window_start"), *windows.columns[1:]
    )


def sessionize_polls(
    polls: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each stop's polls into sessions. Expects one row per stop and fetch time, with `snapshot_rows`.

    Polls are merged within time slices first, so that no single task sorts all of a stop's polls.
    """
    single_poll_sessions = polls.withColumns(
        {
            **dict.fromkeys(["session_start", "session_end"], F.col(FETCHED_AT)),
            "polls": F.lit(1),
            "slice_no": slice_number(FETCHED_AT),
        }
    )
    slice_sessions = _merge_sessions(
        single_poll_sessions, ["source_stop_id", "slice_no"], gap_minutes
    )
    return _merge_sessions(slice_sessions, ["source_stop_id"], gap_minutes)


def _merge_sessions(
    sessions: DataFrame, partition_cols: Sequence[str], gap_minutes: float
) -> DataFrame:
    window_spec = Window.partitionBy(*partition_cols).orderBy("session_start")
    gap = exact_minutes_between("session_start", F.lag("session_end").over(window_spec))
    return (
        sessions.withColumn("gap", gap)
        .withColumn(
            "session_no", F.count_if(F.col("gap") > gap_minutes).over(window_spec)
        )
        .groupBy(*partition_cols, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("polls").alias("polls"),
            F.sum("snapshot_rows").alias("snapshot_rows"),
            F.min_by("gap", "session_start").alias("gap_before_minutes"),
        )
        .drop("session_no")
    )
