"""Tests for the build, data test, health check and refresh jobs, both full and incremental."""

from __future__ import annotations

import re
from datetime import date

import pytest

from arrival_stability import tables
from arrival_stability.operators import marts, series
from arrival_stability.operators.quality import Expectations, count_failures
from arrival_stability.plans import incremental, reports
from arrival_stability.plans.build import build_marts
from arrival_stability.plans.data_tests import TEST_FAILURES, run_data_tests
from arrival_stability.plans.freshness import check_freshness
from arrival_stability.plans.health import run_health_checks
from arrival_stability.plans.outcome import JobFailedError
from arrival_stability.plans.refresh import scheduled_refresh
from arrival_stability.session import create_small_df
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.lease import NamespaceLockedError, sole_run
from tests.builders import (
    at,
    make_departure,
    make_envelope,
    make_df,
    write_landing_files,
    records,
    make_snapshot,
)
from tests.comparison import assert_same_rows
from tests.faults import Killed, list_partition_files, stop_before_write, unreadable

HISTORY_ROWS = [
    make_snapshot(at("12:00", 5), at("12:20", 5), trip_id="untouched"),
    make_snapshot(at("12:02", 5), at("12:21", 5), trip_id="untouched"),
    make_snapshot(at("12:00", 6), at("12:20", 6), trip_id="seen once"),
    make_snapshot(at("00:01", 8), at("00:20", 8), trip_id="moves", route_id=None),
    make_snapshot(at("00:05", 8), at("00:22", 8), trip_id="moves", route_id=None),
]
NEW_ROWS = [
    make_snapshot(
        at("23:59", 7), at("00:25", 8), trip_id="moves", route_id=None, run_id="new"
    ),
    make_snapshot(
        at("00:03", 8), at("00:29", 8), trip_id="moves", route_id=None, run_id="new"
    ),
    make_snapshot(at("12:00", 9), at("12:20", 9), trip_id="seen once", run_id="new"),
    make_snapshot(at("12:00", 9), at("12:20", 9), trip_id="still single", run_id="new"),
]


def get_statuses_by_key(report_df, key: str) -> dict:
    return dict(report_df.select(key, "status").collect())


@pytest.fixture
def landing(tmp_path) -> LandingFolder:
    files = {
        f"{minute}.json": make_envelope(
            at(f"12:0{minute}"), [make_departure(at(f"12:2{minute}"))]
        )
        for minute in (0, 3)
    }
    write_landing_files(tmp_path, files)
    return LandingFolder(str(tmp_path))


def test_counts_failures_per_column_and_test_type(spark):
    rows = [
        ("a", "ok"),
        ("a", "OK"),
        ("a", "OK"),
        ("b", "bad"),
        (None, None),
        (None, "ok"),
    ]
    expectations = Expectations(
        ("key", "state"), unique="key", accepted_values={"state": ["ok"]}
    )
    assert count_failures(
        create_small_df(spark, rows, "key string, state string"), expectations
    ) == {
        ("key", "not_null"): 2,
        ("state", "not_null"): 1,
        ("key", "unique"): 1,
        ("state", "accepted_values"): 2,
    }


def test_failed_model_skips_only_downstream_models_and_checks_report_missing_tables(
    spark, warehouse
):
    warehouse.replace(tables.RAW, make_df(spark, tables.RAW, HISTORY_ROWS))
    warehouse.ensure(tables.AUDIT, tables.AUDIT_SCHEMA)

    build_outcome = build_marts(warehouse, warehouse)
    assert {
        model: status
        for model, status in get_statuses_by_key(build_outcome.report, "model").items()
        if status != "success"
    } == {
        tables.STAGED_COLORS: "failed",
        tables.DAILY_ROUTES: "skipped",
        tables.ROUTE_SCORES: "skipped",
    }
    with pytest.raises(JobFailedError, match=tables.STAGED_COLORS):
        build_outcome.raise_on_failure()

    test_results = run_data_tests(warehouse, warehouse).report.collect()
    assert len(test_results) == 47
    failed_tables = {row.table_name for row in test_results if row.status == "fail"}
    assert failed_tables == {
        tables.ROUTE_COLORS,
        tables.DAILY_ROUTES,
        tables.ROUTE_SCORES,
    }

    health_outcome = run_health_checks(warehouse, warehouse, min_raw_rows=6)
    assert health_outcome.failures == (
        "raw_rows",
        f"table_exists:{tables.DAILY_ROUTES}",
        f"table_exists:{tables.ROUTE_SCORES}",
    )
    checks = health_outcome.report.collect()
    assert [check.status for check in checks] == ["fail"] * 3 + ["pass"] * 15
    assert all((check.details is None) == (check.status == "pass") for check in checks)


def test_only_existence_checks_run_when_raw_table_is_missing(spark, warehouse):
    warehouse.replace(tables.HEATMAP, spark.range(1))
    statuses = get_statuses_by_key(
        run_health_checks(warehouse, warehouse).report, "check_name"
    )
    assert len(statuses) == 9 and all(
        name.startswith("table_exists:") for name in statuses
    )


def test_empty_marts_warn_in_health_checks_and_fail_exploration_report(
    warehouse, tmp_path
):
    write_landing_files(
        tmp_path,
        {"only.json": make_envelope(at("12:00"), [make_departure(at("12:20"))])},
    )
    assert scheduled_refresh(warehouse, LandingFolder(str(tmp_path))).failures == ()
    assert (
        run_health_checks(warehouse, warehouse).report.filter("status = 'warn'").count()
        == 5
    )
    with pytest.raises(reports.NoMetricsError):
        reports.build_exploration_report(warehouse)


def test_refresh_recovers_from_repeated_crashes(warehouse, landing):
    for finished_writes in (2, 3):
        with stop_before_write(finished_writes, Killed):
            scheduled_refresh(warehouse, landing)
    report_df = scheduled_refresh(warehouse, landing).raise_on_failure()

    observed = dict(report_df.select("item", "observed").collect())
    assert (
        len(observed),
        observed[tables.RAW],
        observed[tables.AUDIT],
        observed["failed_checks"],
    ) == (15, 2, 2, 0)
    assert warehouse.read(tables.ROUTE_SCORES).select(
        "p90_drift_minutes", "avg_update_count"
    ).collect() == [(3, 2)]


def test_refresh_scans_raw_json_three_times_and_stores_test_failures(
    spark, warehouse, landing, tmp_path
):
    list_executions = spark._jsparkSession.sharedState().statusStore().executionsList
    conflicting_departures = [
        make_departure(at("12:25"), route_id=route) for route in ("R0", "R1")
    ]
    assert scheduled_refresh(warehouse, landing).failures == ()
    assert warehouse.read(TEST_FAILURES).isEmpty()

    write_landing_files(
        tmp_path, {"twice.json": make_envelope(at("12:05"), conflicting_departures)}
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    baseline_execution_id = list_executions().last().executionId()
    assert scheduled_refresh(warehouse, landing).failures == ("test",)
    (failure,) = warehouse.read(TEST_FAILURES).collect()
    assert (*failure[:3], failure.row_count) == (
        tables.STAGED_SNAPSHOTS,
        "snapshot_key",
        "unique",
        2,
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    new_executions = list_executions().takeRight(
        list_executions().last().executionId() - baseline_execution_id
    )
    plans = [
        new_executions.apply(index).physicalPlanDescription()
        for index in range(new_executions.size())
    ]
    assert (
        sum(
            bool(re.search(r"Scan parquet .*\nOutput .*raw_departure_json", plan))
            for plan in plans
        )
        == 3
    )


def test_freshness_thresholds_are_inclusive_and_future_rows_are_ignored(
    spark, warehouse
):
    warehouse.replace(
        tables.RAW,
        make_df(
            spark,
            tables.RAW,
            [make_snapshot(at("12:00", day), None) for day in (8, 20)],
        ),
    )
    warehouse.replace(
        tables.AUDIT,
        make_df(spark, tables.AUDIT, [{"ingestion_timestamp": at("12:30")}]),
    )
    check_times = [at("13:00:00.9"), at("13:00:01"), at("12:00", 9)]
    outcome = check_freshness(warehouse, check_times)
    assert [
        row["status"] for row in records(outcome.report, "table_name", "checked_at")
    ] == [
        *("pass", "pass", "warn"),
        *("pass", "warn", "warn"),
    ]
    assert outcome.failures == ()
    assert check_freshness(warehouse, [at("12:00:01", 9)]).failures == (tables.RAW,)
    assert check_freshness(warehouse, [at("12:00")]).failures == (tables.AUDIT,)


def test_failed_task_skips_downstream_tasks(spark, warehouse, landing):
    warehouse.replace(tables.AUDIT, make_df(spark, tables.AUDIT, []).drop("status"))
    outcome = scheduled_refresh(warehouse, landing)
    assert outcome.failures == ("ingest",)
    assert [row.status for row in outcome.report.collect()] == ["failed"] * 3 + [
        "skipped"
    ] * 12


def test_concurrent_refresh_in_same_namespace_is_rejected(warehouse, landing):
    with sole_run(warehouse), pytest.raises(NamespaceLockedError):
        scheduled_refresh(warehouse, landing)
    assert not warehouse.exists(tables.RAW)


def test_incremental_update_matches_full_rebuild_after_retries_and_skips_unaffected_partitions(
    spark, warehouse
):
    warehouse.replace(
        tables.RAW, make_df(spark, tables.RAW, HISTORY_ROWS), "ingestion_date"
    )
    new_rows_df = make_df(spark, tables.RAW, NEW_ROWS)
    with pytest.raises(JobFailedError, match="start_incremental"):
        incremental.apply_incremental_update(warehouse, new_rows_df)
    incremental.start_incremental(warehouse)
    unaffected_rows = records(
        warehouse.read(tables.DRIFT_METRICS).filter("trip_id = 'untouched'")
    )
    summary_files = set(warehouse.read(tables.DAILY_STOPS).inputFiles())
    warehouse.append(tables.RAW, new_rows_df)

    with unreadable(list_partition_files(warehouse, "2025-03-05")):
        for finished_writes in (1, 2, 3):
            with stop_before_write(finished_writes):
                incremental.apply_incremental_update(warehouse, new_rows_df)
        result = incremental.apply_incremental_update(warehouse, new_rows_df)

    assert dict(result.changes.select("trip_id", "change").collect()) == {
        "moves": "updated",
        "seen once": "inserted",
    }
    assert result.days == {date(2025, 3, day) for day in (6, 7, 8)}
    stored_df = warehouse.read(tables.DRIFT_METRICS)
    rebuilt_df = series.drift_metrics(warehouse.read(tables.RAW))
    assert_same_rows(
        stored_df.drop("metric_computed_at"), rebuilt_df.drop("metric_computed_at")
    )
    assert_same_rows(
        warehouse.read(tables.DAILY_STOPS), marts.build_daily_stop_summary(rebuilt_df)
    )
    assert records(stored_df.filter("trip_id = 'untouched'")) == unaffected_rows
    (unchanged_file,) = summary_files & set(
        warehouse.read(tables.DAILY_STOPS).inputFiles()
    )
    assert "service_date=2025-03-05" in unchanged_file

    rows_before_rerun = records(stored_df, "trip_id")
    assert incremental.apply_incremental_update(warehouse, new_rows_df).days == set()
    assert records(warehouse.read(tables.DRIFT_METRICS), "trip_id") == rows_before_rerun
