"""Post-refresh health checks: tables exist, raw rows are usable and marts are populated."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability import tables
from arrival_stability.plans.build import MODELS
from arrival_stability.plans.outcome import JobResult
from arrival_stability.plans.parallel import run_in_parallel
from arrival_stability.session import create_small_df
from arrival_stability.sources.warehouse import Warehouse

MIN_RAW_ROWS = 1
REQUIRED_TABLES = (tables.RAW, tables.AUDIT, tables.STAGED_SNAPSHOTS, *tables.MARTS)

# Table -> {check name: column whose non-null values are counted}.
_COUNT_CHECK_COLUMNS = {
    tables.RAW: {
        "raw_rows": "*",
        "rows_with_stop_name": "stop_name",
        "rows_with_trip_id": "trip_id",
        "rows_with_eta": tables.ESTIMATE,
        "rows_with_schedule": tables.SCHEDULED_DEPARTURE,
    },
    tables.DRIFT_METRICS: {"metric_rows": "*", "metrics_with_drift": "drift_minutes"},
    **{mart: {f"dashboard_rows:{mart}": "*"} for mart in tables.TRUST_MARTS},
}


class CheckResult(NamedTuple):
    check_name: str
    status: str
    observed_value: str
    details: str | None


def run_health_checks(
    sources: Warehouse, marts: Warehouse, min_raw_rows: int = MIN_RAW_ROWS
) -> JobResult:
    """Run all health checks and return a report sorted by status and name.

    A missing table or unusable raw data fails. An empty mart only warns, since that is expected until a trip
    has been observed twice. Count checks are skipped if the raw table is missing.
    """
    warehouse_by_table = {
        table: marts if table in MODELS else sources for table in REQUIRED_TABLES
    }
    existing_tables = {
        table
        for table, warehouse in warehouse_by_table.items()
        if warehouse.exists(table)
    }
    checks = [
        _make_check_result(
            f"table_exists:{table}",
            table in existing_tables,
            table,
            "fail",
            f"Not found in {warehouse.namespace}.",
        )
        for table, warehouse in warehouse_by_table.items()
    ]

    def check_table_counts(table: str) -> list[CheckResult]:
        return _run_count_checks(
            table, warehouse_by_table[table].read(table), min_raw_rows
        )

    if tables.RAW in existing_tables:
        for table_checks in run_in_parallel(
            marts.spark,
            check_table_counts,
            existing_tables & _COUNT_CHECK_COLUMNS.keys(),
        ):
            checks += table_checks
    checks.sort(key=lambda check: (check.status, check.check_name))
    report = create_small_df(
        marts.spark, checks, ", ".join(f"{name} string" for name in CheckResult._fields)
    )
    return JobResult(
        report, tuple(check.check_name for check in checks if check.status == "fail")
    )


def _run_count_checks(
    table: str, df: DataFrame, min_raw_rows: int
) -> list[CheckResult]:
    counts = df.agg(
        *(
            F.count(column).alias(name)
            for name, column in _COUNT_CHECK_COLUMNS[table].items()
        )
    ).first()
    severity = "fail" if table == tables.RAW else "warn"
    checks = []
    for name, count in counts.asDict().items():
        min_count = min_raw_rows if name == "raw_rows" else 1
        checks.append(
            _make_check_result(
                name,
                count >= min_count,
                str(count),
                severity,
                f"Expected at least {min_count} in {table}.",
            )
        )
    return checks


def _make_check_result(
    name: str, passed: bool, observed: str, severity: str, details: str
) -> CheckResult:
    return (
        CheckResult(name, "pass", observed, None)
        if passed
        else CheckResult(name, severity, observed, details)
    )
