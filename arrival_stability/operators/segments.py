"""Measure how predicted delay accumulates between consecutive stops of a trip within a poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.functions.clock import seconds_between
from arrival_stability.operators.marts import filter_named_routes
from arrival_stability.operators.quantiles import nearest_rank, find_values_at_ranks
from arrival_stability.operators.series import filter_complete_snapshots
from arrival_stability.session import materialize
from arrival_stability.tables import ESTIMATE, FETCHED_AT, SCHEDULED_DEPARTURE

SEGMENT_KEY = ["route_short_name", "from_stop_id", "to_stop_id"]

_TRIP_POLL_KEY = ("trip_id", "route_short_name", FETCHED_AT)


def build_consecutive_stop_pairs(raw: DataFrame) -> DataFrame:
    """Return each pair of consecutive stops, in schedule order, per trip and poll.

    `gain_seconds` is the increase in predicted delay between the stops. `is_conflict` is true if the stop scheduled
    later has an earlier estimate. Stops are deduplicated to their latest estimate before sorting, so each window
    partition holds one row per stop, however often a placeholder trip is repeated.
    """
    trip_stops = (
        filter_named_routes(filter_complete_snapshots(raw))
        .groupBy(*_TRIP_POLL_KEY, "stop_id")
        .agg(F.max(F.struct(ESTIMATE, SCHEDULED_DEPARTURE)).alias("times"))
        .select(*_TRIP_POLL_KEY, "stop_id", "times.*")
    )
    trip_window = Window.partitionBy(*_TRIP_POLL_KEY).orderBy(
        SCHEDULED_DEPARTURE, "stop_id"
    )
    pairs = trip_stops.withColumn(
        "before",
        F.lag(F.struct("stop_id", ESTIMATE, SCHEDULED_DEPARTURE)).over(trip_window),
    )
    prev_estimate = F.col("before")[ESTIMATE]
    prev_scheduled = F.col("before")[SCHEDULED_DEPARTURE]
    delay_gain = seconds_between(ESTIMATE, SCHEDULED_DEPARTURE) - seconds_between(
        prev_estimate, prev_scheduled
    )
    return pairs.filter("before IS NOT NULL").select(
        *_TRIP_POLL_KEY,
        F.col("before.stop_id").alias("from_stop_id"),
        F.col("stop_id").alias("to_stop_id"),
        delay_gain.alias("gain_seconds"),
        (
            (F.col(SCHEDULED_DEPARTURE) > prev_scheduled)
            & (F.col(ESTIMATE) < prev_estimate)
        ).alias("is_conflict"),
    )


def compute_route_segment_delay(raw: DataFrame) -> DataFrame:
    """Compute pair, trip and conflict counts and the mean and exact p90 delay gain for each route segment."""
    gain_counts = materialize(
        build_consecutive_stop_pairs(raw)
        .groupBy(*SEGMENT_KEY, "trip_id", F.col("gain_seconds").alias("value"))
        .agg(
            F.count("*").alias("frequency"),
            F.count_if("is_conflict").alias("conflicts"),
        )
    )
    totals = gain_counts.groupBy(SEGMENT_KEY).agg(
        F.count_distinct("trip_id").alias("trips"),
        F.sum("conflicts").alias("conflicts"),
    )
    return (
        find_values_at_ranks(gain_counts, SEGMENT_KEY, {"p90": nearest_rank(90)})
        .join(totals, SEGMENT_KEY)
        .selectExpr(
            *SEGMENT_KEY,
            "size AS pairs",
            "trips",
            "conflicts",
            "total / (size * 60) AS avg_gain_minutes",
            "p90 / 60 AS p90_gain_minutes",
        )
    )
