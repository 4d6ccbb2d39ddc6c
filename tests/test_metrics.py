"""Tests for drift metrics and trust scores against hand-calculated examples."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrival_stability.operators import (
    effects,
    exploration,
    marts,
    series,
    sketches,
    trends,
)
from arrival_stability.queries import monitoring, trust
from arrival_stability.queries.definitions import load_sql_definition
from arrival_stability.queries.inputs import read_raw_table
from arrival_stability.session import create_small_df
from arrival_stability.tables import RAW, ROUTE_COLORS
from tests.builders import at, make_df, records, make_snapshot
from tests.comparison import assert_same_rows, run_sql

HOPPER_COLUMNS = {
    "stop_id": "S2:1",
    "route_id": "R2",
    "route_short_name": "3N GREEN HOPPER",
}
FOUR_TRIP_SNAPSHOTS = [
    make_snapshot(at("12:00"), at("12:20:00")),
    make_snapshot(at("12:02"), at("12:23:00")),
    make_snapshot(at("12:04"), at("12:21:30")),
    make_snapshot(at("12:06"), at("12:25:00")),
    make_snapshot(
        at("12:00"), at("12:31"), trip_id="B", scheduleddeparture=at("12:30")
    ),
    make_snapshot(
        at("12:02"), at("12:30"), trip_id="B", scheduleddeparture=at("12:30")
    ),
    make_snapshot(
        at("12:00"),
        at("12:10"),
        trip_id="C",
        scheduleddeparture=at("12:10"),
        **HOPPER_COLUMNS,
    ),
    make_snapshot(
        at("12:02"),
        at("12:10"),
        trip_id="C",
        scheduleddeparture=at("12:10"),
        **HOPPER_COLUMNS,
    ),
    make_snapshot(
        at("12:00"),
        at("12:45"),
        trip_id="D",
        scheduleddeparture=at("12:40"),
        **HOPPER_COLUMNS,
    ),
]
ROUTE_COLOR_ROWS = [
    {"route_short_name": name, "route_group_name": name}
    for name in ("Yellow", "Green", "Green Hopper")
]


def make_drift_metrics(spark, rows):
    """Build a drift metrics DataFrame from (route name, stop ID, drift minutes, update count) tuples."""
    rows_with_ids = [(str(trip_id), "R", *row) for trip_id, row in enumerate(rows)]
    base_schema = "trip_id string, route_id string, route_short_name string, stop_id string, drift_minutes double"
    return create_small_df(
        spark, rows_with_ids, f"{base_schema}, update_count long"
    ).selectExpr("*", "'' AS stop_name")


def test_drift_metrics_match_hand_calculated_values(spark):
    metrics_df = series.drift_metrics(
        make_df(spark, RAW, FOUR_TRIP_SNAPSHOTS * 2)
    ).select(
        "trip_id",
        "update_count",
        "drift_minutes",
        "net_drift_minutes",
        "absolute_eta_movement_minutes",
        "monotonicity_violation_count",
        "max_forward_jump_minutes",
        "max_backward_jump_minutes",
        "avg_estimate_offset_minutes",
        "prediction_volatility_minutes",
        "avg_time_to_departure_minutes",
    )
    assert {row[0]: row[1:] for row in metrics_df.collect()} == {
        "A": pytest.approx((4, 5, 5, 8, 1, 3.5, 1.5, 2.375, 2.136001, 19.375)),
        "B": pytest.approx((2, 1, -1, 1, 1, 0, 1, 0.5, 0.707107, 29.5)),
        "C": (2, 0, 0, 0, 0, 0, 0, 0, 0, 9),
    }


def test_route_scores_match_hand_calculated_values(spark):
    metrics_df = series.drift_metrics(make_df(spark, RAW, FOUR_TRIP_SNAPSHOTS))
    scores_df = marts.route_scores(
        metrics_df, make_df(spark, ROUTE_COLORS, ROUTE_COLOR_ROWS)
    )
    actual_df = scores_df.select(
        "route_id",
        "route_group_name",
        "observed_trip_count",
        "avg_drift_minutes",
        "p50_drift_minutes",
        "p90_drift_minutes",
        "pct_trips_ran_late",
        "eta_trust_score",
        "suggested_buffer_minutes",
        "student_guidance",
    )
    assert sorted(actual_df.collect()) == [
        ("R0", "Yellow", 2, 3, 1, 5, 0.5, 55, 5, "Keep checking"),
        ("R2", "Green Hopper", 1, 0, 0, 0, 0, 100, 0, "Safe to trust"),
    ]


def test_metric_variants_handle_duplicates_and_reused_trip_ids_differently(spark):
    first_day_rows = [
        make_snapshot(at("11:59"), at("12:20:00.9")),
        make_snapshot(at("12:01"), at("12:20:00.1")),
    ]
    duplicate_rows = [first_day_rows[0], {**first_day_rows[0], "run_id": "later-run"}]
    raw_df = make_df(
        spark,
        RAW,
        [
            *first_day_rows,
            *duplicate_rows,
            make_snapshot(at("12:00", 9), at("12:20", 9)),
        ],
    )

    def collect_summary(metrics_df):
        return metrics_df.select(
            "update_count", "drift_minutes", "monotonicity_violation_count"
        ).collect()

    assert collect_summary(series.drift_metrics(raw_df)) == [(4, 1440, 1)]
    assert collect_summary(series.compute_compact_drift_metrics(raw_df)) == [
        (5, 1440, 0)
    ]
    assert collect_summary(series.dated_drift_metrics(raw_df)) == [(2, 0, 0)]
    assert (
        collect_summary(series.compute_compact_drift_metrics(raw_df, min_snapshots=6))
        == []
    )


def test_volatility_is_numerically_stable_for_large_schedule_offsets(spark):
    rows = [
        {**row, "scheduleddeparture": at("00:00").replace(year=1970)}
        for row in FOUR_TRIP_SNAPSHOTS[:4]
    ]
    volatility = (
        series.drift_metrics(make_df(spark, RAW, rows))
        .first()
        .prediction_volatility_minutes
    )
    assert volatility == pytest.approx(np.std([0, 3, 1.5, 5], ddof=1), rel=1e-12)


def test_metrics_are_independent_of_partitioning_and_within_bounds(spark, odd_folder):
    raw_df = read_raw_table(spark, odd_folder)
    baseline_rows, repartitioned_rows = (
        records(series.drift_metrics(df, computed_at=at("00:00")), *series.SERIES_KEY)
        for df in (raw_df, raw_df.repartition(7))
    )
    assert baseline_rows == repartitioned_rows
    for row in baseline_rows:
        assert (
            abs(row["net_drift_minutes"])
            <= row["drift_minutes"]
            <= row["absolute_eta_movement_minutes"]
        )
        assert row["monotonicity_violation_count"] < row["update_count"]


def test_featured_trip_prefers_series_with_enough_updates_on_matching_route(spark):
    metrics_df = make_drift_metrics(
        spark,
        [
            ("Red", "a", 9.0, 4),
            ("Blue", "b", 5.0, 5),
            ("Green", "c", 1.0, 8),
            (None, "d", 6.0, 5),
        ],
    )
    for route_filter, expected in (
        ("", "Unknown route"),
        ("Gre", "Green"),
        ("gre", "Red"),
        ("Red", "Red"),
    ):
        assert (
            exploration.select_featured_trip(metrics_df, route_filter)
            .first()
            .route_label
            == expected
        )


def test_histogram_centers_constant_drift_in_one_minute_range(spark):
    bins = exploration.compute_drift_histogram(
        make_drift_metrics(spark, [("Red", "a", 2.0, 2)] * 3), bins=4
    ).collect()
    assert bins == [
        (1, 1.5, 1.75, 0),
        (2, 1.75, 2.0, 0),
        (3, 2.0, 2.25, 3),
        (4, 2.25, 2.5, 0),
    ]


def test_anomaly_requires_score_above_six_and_ten_series_per_route(spark):
    baseline_drifts = [0.1] * 8
    rows = [("Red", "a", drift, 2) for drift in (*baseline_drifts, 3.1, 187 / 60)]
    rows += [("Blue", "a", drift, 2) for drift in (*baseline_drifts, 50.0)]
    anomalies_df = trends.detect_drift_anomalies(
        make_drift_metrics(spark, rows)
    ).select("drift_minutes", "route_spread_minutes")
    assert anomalies_df.collect() == [(187 / 60, 0.5)]


def test_approximate_percentiles_of_large_groups_are_within_error_bound(spark):
    size_col = F.explode(F.lit([5_001, 12_499, 14_999, 150_001])).alias("size")
    ranks_df = spark.range(1, 150_002, numPartitions=8).select(
        F.col("id").alias("drift_minutes"), size_col
    )
    percentiles_df = (
        ranks_df.filter("drift_minutes <= size")
        .groupBy("size")
        .agg(*marts.drift_percentiles(50, 90, 95))
    )
    for size, *values in percentiles_df.collect():
        exact = [-(-size * percent // 100) for percent in (50, 90, 95)]
        assert values == pytest.approx(exact, abs=size / 5_000 if size > 12_500 else 0)


def compute_expected_ridge_effects(rows) -> dict:
    levels = sorted(
        {("route", row[0]) for row in rows} | {("stop", row[1]) for row in rows}
    )
    design = np.array(
        [
            [level in (("route", row[0]), ("stop", row[1])) for level in levels]
            for row in rows
        ],
        float,
    )
    capped_drift = np.minimum([row[2] for row in rows], 60)
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (capped_drift - capped_drift.mean()),
    )
    trip_counts = design.sum(axis=0)
    return {
        level: values
        for level, *values in zip(
            levels,
            trip_counts,
            design.T @ capped_drift / trip_counts,
            coefficients,
            strict=True,
        )
    }


def assert_effects_match(actual_df, rows):
    exact = compute_expected_ridge_effects(rows)
    expected = {
        level: pytest.approx(values, abs=effects.TOLERANCE_MINUTES)
        for level, values in exact.items()
    }
    assert {row[:2]: list(row[2:]) for row in actual_df.collect()} == expected


def test_effects_match_closed_form_ridge_solution(spark, odd_folder, empty_folder):
    rows = run_sql(
        odd_folder,
        f"SELECT route_short_name, stop_id, drift_minutes FROM ({load_sql_definition('named_series')})",
    )
    assert_effects_match(
        trust.route_stop_drift_effects(spark, odd_folder),
        [tuple(row.values()) for row in rows.to_pylist()],
    )
    assert trust.route_stop_drift_effects(spark, empty_folder).isEmpty()


def test_effects_converge_on_chain_of_high_volume_routes_with_little_overlap(spark):
    rows = [
        (
            f"route {route_index}",
            f"stop {route_index + stop_offset}",
            float(route_index**2 + 9 * stop_offset),
            2,
        )
        for route_index in range(8)
        for stop_offset, trip_count in ((0, 3_000), (1, 200 * route_index + 1))
        for _ in range(trip_count)
    ]
    assert_effects_match(
        effects.fit_drift_effects(make_drift_metrics(spark, rows)), rows
    )


@pytest.mark.parametrize("tables", ["odd_folder", "large_folder", "empty_folder"])
def test_coverage_estimates_are_close_to_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = run_sql(
        folder,
        """
        SELECT ingestion_date, count(*), count(DISTINCT trip_id), count(DISTINCT stop_id),
               count(DISTINCT stop_id || '/' || trip_id)
        FROM raw_departure_snapshots GROUP BY ROLLUP (ingestion_date) HAVING count(*) > 0
        """,
    )
    expected = {
        day: (row_count, pytest.approx(tuple(distinct_counts), rel=0.05))
        for day, row_count, *distinct_counts in (
            row.values() for row in exact.to_pylist()
        )
    }
    assert {
        row[0]: (row[1], row[2:])
        for row in monitoring.approx_daily_coverage(spark, folder).collect()
    } == expected


def test_date_range_coverage_is_estimated_from_daily_sketches(spark):
    trips_by_day = {7: "AB", 8: "BC", 9: "D"}
    raw_df = make_df(
        spark,
        RAW,
        [
            make_snapshot(at("12:00", day), None, trip_id=trip_id)
            for day in trips_by_day
            for trip_id in trips_by_day[day]
        ],
    )
    coverage_df = sketches.estimate_coverage_between(
        sketches.build_daily_sketches(raw_df), date(2025, 3, 7), date(2025, 3, 8)
    )
    assert_same_rows(
        coverage_df,
        spark.sql(
            "SELECT 4L AS snapshot_rows, 3L AS trips, 1L AS stops, 3L AS stop_visits"
        ),
    )
