"""Data quality tests that run after every build."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability import tables
from arrival_stability.functions.grades import TRUST_LABELS
from arrival_stability.operators.quality import (
    Expectations,
    run_quality_checks,
    summarize_findings,
)
from arrival_stability.plans.build import MODELS
from arrival_stability.plans.outcome import JobResult
from arrival_stability.plans.parallel import run_in_parallel
from arrival_stability.session import materialize, create_small_df
from arrival_stability.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_FAILURES = "data_test_failures"

_RUN_COLUMNS = ("run_id", "ingestion_timestamp", "ingestion_date", "source_stop_id")
_SCORE_COLUMNS = ("observed_trip_count", "eta_trust_score")
_ACCEPTED_LABELS = {"eta_trust_label": TRUST_LABELS}

EXPECTATIONS = {
    tables.RAW: Expectations(_RUN_COLUMNS),
    tables.AUDIT: Expectations(
        _RUN_COLUMNS, accepted_values={"status": (tables.SUCCESS, tables.FAILED)}
    ),
    tables.ROUTE_COLORS: Expectations(("route_short_name",)),
    tables.STAGED_SNAPSHOTS: Expectations(
        ("snapshot_key", *_RUN_COLUMNS), unique="snapshot_key"
    ),
    tables.ETA_UPDATES: Expectations(
        (
            "snapshot_key",
            "run_id",
            "stop_id",
            "trip_id",
            "estimated_departure",
            "scheduled_departure",
        )
    ),
    tables.DRIFT_METRICS: Expectations(
        (
            "metric_key",
            "first_ingestion_date",
            "last_ingestion_date",
            "stop_id",
            "trip_id",
            "drift_minutes",
            "update_count",
        ),
        unique="metric_key",
    ),
    tables.DAILY_STOPS: Expectations(("service_date", "stop_id")),
    tables.DAILY_ROUTES: Expectations(("service_date",)),
    tables.ROUTE_SCORES: Expectations(
        ("route_short_name", *_SCORE_COLUMNS, "suggested_buffer_minutes"),
        accepted_values=_ACCEPTED_LABELS,
    ),
    tables.STOP_SCORES: Expectations(
        ("stop_id", *_SCORE_COLUMNS, "suggested_buffer_minutes"),
        accepted_values=_ACCEPTED_LABELS,
    ),
    tables.HEATMAP: Expectations(("route_short_name", "stop_id", *_SCORE_COLUMNS)),
}

_REPORT_SCHEMA = "table_name string, column_name string, test_name string, failures bigint, status string"
_FAILURES_SCHEMA = "table_name string, column_name string, test_name string, failing_value string, row_count bigint"


@dataclass(frozen=True)
class DataTestResult(JobResult):
    """A job result that also holds the failing values and the row count of each table that could be tested."""

    failing_values: DataFrame
    row_counts: Mapping[str, int]

    def store_failing_values(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the table of failing values. It is empty if all tests passed."""
        return warehouse.replace(TEST_FAILURES, self.failing_values)


def run_data_tests(sources: Warehouse, marts: Warehouse) -> DataTestResult:
    """Run all tests without stopping on failure. Tests on a missing table or column fail with a null count."""
    row_counts = {}
    failure_dfs = [create_small_df(marts.spark, [], _FAILURES_SCHEMA)]

    def run_table_tests(table: str) -> list[tuple]:
        warehouse = marts if table in MODELS else sources
        try:
            findings = materialize(
                run_quality_checks(warehouse.read(table), EXPECTATIONS[table])
            )
            row_counts[table], failure_counts = summarize_findings(
                findings, EXPECTATIONS[table]
            )
            if any(failure_counts.values()):
                failure_dfs.append(
                    findings.dropna(subset="test_name").select(F.lit(table), "*")
                )
        except AnalysisException as error:
            log.error("%s could not be tested: %s", table, error.getCondition())
            failure_counts = dict.fromkeys(EXPECTATIONS[table].tests)
        return [
            (table, *test, count, "pass" if count == 0 else "fail")
            for test, count in failure_counts.items()
        ]

    report_rows = [
        row
        for table_rows in run_in_parallel(marts.spark, run_table_tests, EXPECTATIONS)
        for row in table_rows
    ]
    failures = tuple(
        f"{test_name}({table}.{column})"
        for table, column, test_name, count, _ in report_rows
        if count != 0
    )
    report = create_small_df(marts.spark, report_rows, _REPORT_SCHEMA)
    return DataTestResult(
        report, failures, reduce(DataFrame.union, failure_dfs), row_counts
    )
