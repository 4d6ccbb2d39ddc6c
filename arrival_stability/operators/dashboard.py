"""Dashboard feeds built from the trust marts, rounded for display and ranked in display order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions.clock import mean_minutes
from arrival_stability.operators.palette import COLOR_COLUMNS
from arrival_stability.operators.ranking import nulls_last, with_global_rank
from arrival_stability.operators.series import ROUTE_KEY

_GRADE_COLUMNS = (
    "eta_trust_score",
    "eta_trust_label",
    "student_guidance",
    "suggested_buffer_minutes",
)


def build_headline_metrics(route_scores: DataFrame) -> DataFrame:
    """Return one row of averages over the scored routes, weighting routes equally regardless of trip count."""
    return route_scores.agg(
        F.count("*").alias("scored_routes"),
        F.round(F.avg("eta_trust_score"), 1).alias("avg_route_trust_score"),
        F.round(F.avg("suggested_buffer_minutes"), 1).alias(
            "avg_suggested_buffer_minutes"
        ),
        F.round(mean_minutes("p90_drift_minutes"), 2).alias("avg_p90_drift_minutes"),
    )


def build_route_feed(route_scores: DataFrame) -> DataFrame:
    """Build the route feed, ranked by ascending trust score."""
    pct_col = "pct_trips_drift_ge_5_min"
    feed = route_scores.select(
        *ROUTE_KEY,
        *COLOR_COLUMNS,
        "observed_trip_count",
        *_GRADE_COLUMNS,
        *_round_columns("p50_drift_minutes", "p90_drift_minutes"),
        (F.col(pct_col).cast("decimal(4,3)") * 100).cast("double").alias(pct_col),
    )
    return with_global_rank(
        feed,
        ["eta_trust_score", F.desc("observed_trip_count"), *nulls_last(*ROUTE_KEY)],
    )


def build_stop_feed(stop_scores: DataFrame) -> DataFrame:
    """Build the stop feed, ranked by descending suggested buffer."""
    feed = stop_scores.select(
        "stop_id",
        _stop_label(),
        "observed_trip_count",
        *_GRADE_COLUMNS,
        *_round_columns("p90_drift_minutes"),
    )
    return with_global_rank(
        feed,
        [F.desc("suggested_buffer_minutes"), F.desc("observed_trip_count"), "stop_id"],
    )


def build_heatmap_feed(heatmap: DataFrame) -> DataFrame:
    """Build the route-by-stop heatmap feed, ranked by descending p90 drift."""
    feed = heatmap.select(
        *ROUTE_KEY,
        "stop_id",
        _stop_label(),
        "observed_trip_count",
        *_round_columns("avg_drift_minutes", "p90_drift_minutes"),
        "eta_trust_score",
        "eta_trust_label",
        "suggested_buffer_minutes",
    )
    tiebreakers = nulls_last("route_short_name", "stop_id", "route_id")
    return with_global_rank(
        feed, [F.desc("p90_drift_minutes"), F.desc("observed_trip_count"), *tiebreakers]
    )


def _stop_label() -> Column:
    return F.coalesce("stop_display_name", "stop_name", "stop_id").alias("stop_label")


def _round_columns(*names: str) -> list[Column]:
    return [F.round(name, 2).alias(name) for name in names]
