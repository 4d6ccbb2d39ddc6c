"""Boundary condition tests for reports, with hand-calculated expected values."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from arrival_stability.model.features import FEATURES
from arrival_stability.model.stability import feature_stability
from arrival_stability.queries import inputs, jobs, monitoring, trust
from arrival_stability.tables import AUDIT, RAW
from tests.builders import at, make_snapshot, write_tables


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects the selected columns as sorted tuples."""

    def run_query(query, columns: str, rows_by_table: dict) -> list:
        result = query(spark, write_tables(tmp_path, rows_by_table)).selectExpr(
            *columns.split()
        )
        return sorted(map(tuple, result.collect()))

    return run_query


def make_trip_snapshots(
    trip_id: str, drift_seconds: float, day: int = 8, **overrides
) -> list[dict]:
    estimates = (at("12:20", day), at("12:20", day) + timedelta(seconds=drift_seconds))
    return [
        make_snapshot(at(f"12:0{minute}", day), eta, trip_id=trip_id, **overrides)
        for minute, eta in enumerate(estimates)
    ]


def test_backtest_uses_seven_day_lookback_and_covers_drift_equal_to_buffer(report):
    raw = [
        *make_trip_snapshots("first", 121, day=1),
        *make_trip_snapshots("equal", 180),
        *make_trip_snapshots("over", 181),
        *make_trip_snapshots("alone", 0, day=16),
    ]
    columns = "day(service_date) history_trips suggested_buffer_minutes observed_trips covered_trips covered_share"
    assert report(trust.buffer_backtest, columns, {RAW: raw}) == [
        (1, 0, None, 1, None, None),
        (8, 1, 3, 2, 1, 0.5),
        (16, 0, None, 1, None, None),
    ]


def test_weekend_starts_and_ends_at_midnight_utc(report):
    scheduled_time_by_drift = {
        120: at("23:59:59", 7),
        121: at("00:00", 8),
        300: at("23:59:59", 9),
        301: at("00:00", 10),
    }
    raw = [
        row
        for drift, time in scheduled_time_by_drift.items()
        for row in make_trip_snapshots(str(drift), drift, scheduleddeparture=time)
    ]
    columns = "is_weekend hour_of_day eta_trust_score suggested_buffer_minutes eta_trust_label"
    assert report(trust.route_hour_trust, columns, {RAW: raw}) == [
        (False, 0, 55, 6, "Low trust"),
        (False, 23, 82, 2, "High trust"),
        (True, 0, 82, 3, "Medium trust"),
        (True, 23, 55, 5, "Medium trust"),
    ]


def test_reused_trip_id_lowers_only_undated_score(report):
    raw = [
        *make_trip_snapshots("reused", 10),
        *make_trip_snapshots("reused", 30, day=9),
    ]
    columns = "observed_trip_count eta_trust_score undated_trip_count undated_trust_score score_change"
    assert report(trust.dated_route_trust, columns, {RAW: raw}) == [(2, 96, 1, 10, 86)]


def test_vanished_departure_requires_over_ten_minutes_left_and_next_poll_within_five(
    report,
):
    raw = [
        make_snapshot(at("12:00"), at("12:10:01"), trip_id="vanished"),
        make_snapshot(at("12:00"), at("12:10:00.9"), trip_id="due"),
        make_snapshot(at("12:05"), at("12:50"), trip_id="not polled in time"),
        make_snapshot(at("12:10:01"), at("12:50"), trip_id="last poll"),
    ]
    actual = report(
        monitoring.vanished_departures, "trip_id sightings minutes_left", {RAW: raw * 2}
    )
    assert actual == [("vanished", 1, 601 / 60)]


def test_stop_is_stale_after_thirty_minutes(report):
    fetch_time_by_stop = {"newest": "12:30", "just fresh": "12:00", "stale": "11:59:59"}
    tables = {
        RAW: [
            make_snapshot(at(fetch_time), None, source_stop_id=stop)
            for stop, fetch_time in fetch_time_by_stop.items()
        ],
        AUDIT: [
            {
                "source_stop_id": "audited",
                "status": "Success",
                "ingestion_timestamp": at("13:00"),
            }
        ],
        inputs.CONFIGURED_STOPS: [
            {"stop_id": stop} for stop in ("\tstale ", "STALE", " ")
        ],
    }
    assert report(
        monitoring.stop_feed_freshness,
        "source_stop_id is_configured last_success_at state",
        tables,
    ) == [
        ("STALE", True, None, "never_seen"),
        ("audited", False, None, "never_seen"),
        ("just fresh", False, None, "fresh"),
        ("newest", False, None, "fresh"),
        ("stale", True, None, "stale"),
    ]


def test_row_is_late_only_if_fetched_over_an_hour_before_its_run(report):
    files = [
        ("success", 0, "13:00"),
        ("success", 2, "13:05"),
        ("Success", 0, "13:05"),
        ("failed", 0, "13:05"),
    ]
    common_fields = {"run_id": "earlier-run", "source_stop_id": "S1"}
    audit = [
        {
            **common_fields,
            "status": status,
            "rows_extracted": row_count,
            "ingestion_timestamp": at(time),
        }
        for status, row_count, time in files
    ]
    raw = [
        make_snapshot(at(fetch_time), None) for fetch_time in ("12:00", "11:59:58.5")
    ]
    columns = "files polled_stops failed_files empty_files failure_share raw_rows late_rows max_lag_minutes"
    actual = report(monitoring.ingestion_run_summary, columns, {RAW: raw, AUDIT: audit})
    assert actual == [(4, 1, 2, 1, 0.5, 2, 1, 60.025)]


def test_segment_conflict_requires_strict_scheduled_and_estimated_order(report):
    stop_times = [
        ("A", "12:10", "12:12"),
        ("A", "12:10", "12:15"),
        ("B", "12:12", "12:14"),
        ("C", "12:12", "12:13"),
    ]
    raw = [
        make_snapshot(
            at("12:00"), at(estimated), stop_id=stop, scheduleddeparture=at(scheduled)
        )
        for stop, scheduled, estimated in stop_times
    ]
    columns = "from_stop_id to_stop_id pairs trips conflicts p90_gain_minutes"
    actual = report(trust.route_segment_delay, columns, {RAW: raw * 2})
    assert actual == [("A", "B", 1, 1, 1, -3), ("B", "C", 1, 1, 0, -1)]


def test_reconciliation_reports_mismatches_caused_by_duplicate_rows(report):
    raw = [
        *make_trip_snapshots("clean", 60),
        *make_trip_snapshots("copied", 0) * 2,
        *make_trip_snapshots("single", 0)[:1] * 2,
    ]
    columns = "trip_id verdict differing_columns mart_update_count compact_update_count"
    assert report(jobs.drift_metrics_reconciliation, columns, {RAW: raw}) == [
        ("clean", "equal", "", 2, 2),
        ("copied", "different", "update_count", 2, 4),
        ("single", "compact_only", None, None, 2),
    ]


def test_storage_lag_uses_earliest_commit_per_run(report):
    raw = [
        make_snapshot(at("12:00"), None),
        make_snapshot(at("12:20"), None),
        make_snapshot(at("12:20"), None, run_id="unlogged"),
    ]
    commits = [
        {"run_id": "earlier-run", "stored_at": at(commit_time)}
        for commit_time in ("15:00", "12:30")
    ]
    columns = "raw_rows unlogged_rows p50_lag_minutes max_lag_minutes"
    assert report(
        monitoring.storage_lag, columns, {RAW: raw, inputs.RAW_COMMITS: commits}
    ) == [(3, 1, 10, 30)]


def test_value_on_decile_boundary_falls_in_lower_bin(spark):
    def make_features_df(*values):
        return spark.createDataFrame(
            [(value,) * len(FEATURES) for value in values], list(FEATURES)
        )

    # Both distributions have smoothed bin proportions of 3/7, 3/7 and 1/7, in a different order.
    for row in feature_stability(
        make_features_df(1.0, 2.0), make_features_df(2.0, 2.5)
    ).collect():
        assert row[1:] == (2, 2, 3, pytest.approx(4 / 7 * math.log(3)), 1)
