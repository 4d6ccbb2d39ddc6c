"""End-to-end refresh job that runs every 30 minutes: ingest, build, test, verify."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame

from arrival_stability.operators.departures import IngestionRun
from arrival_stability.plans.build import MODELS, build_marts, row_counts
from arrival_stability.plans.colors import load_route_colors
from arrival_stability.plans.data_tests import DataTestResult, run_data_tests
from arrival_stability.plans.health import MIN_RAW_ROWS, run_health_checks
from arrival_stability.plans.ingest import ingest
from arrival_stability.plans.outcome import JobResult
from arrival_stability.session import create_small_df, small_tasks
from arrival_stability.sources.daily_table import DailyTable
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.lease import sole_run
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.tables import AUDIT, FAILED, RAW, ROUTE_COLORS, SKIPPED, SUCCESS

log = logging.getLogger(__name__)

_SOURCE_TABLES = (RAW, AUDIT, ROUTE_COLORS)

# One (observed count, status) tuple per item in a task.
_TaskResults = list[tuple[int | None, str]]


def scheduled_refresh(
    warehouse: Warehouse,
    landing: LandingFolder,
    *,
    color_files: DataFrame | None = None,
    overrides: DataFrame | None = None,
    min_raw_rows: int = MIN_RAW_ROWS,
    run: IngestionRun | None = None,
) -> JobResult:
    """Run the four tasks in order and report the status of each item. If a task fails, downstream tasks are skipped.

    Only one refresh can run in a namespace at a time; a concurrent run raises `NamespaceLockedError`.
    An interrupted refresh is safe to rerun and produces the same tables as an uninterrupted one.
    """

    def ingest_files() -> _TaskResults:
        ingest(warehouse, landing, run, overrides)
        load_route_colors(warehouse, color_files)
        return [
            (count, SUCCESS) for count in row_counts(warehouse, _SOURCE_TABLES).values()
        ]

    @cache
    def get_test_result() -> DataTestResult:
        return run_data_tests(warehouse, warehouse)

    def build_models() -> _TaskResults:
        # Keep tasks small: the metrics and the staging view both deduplicate, so each task holds every row it reads.
        with small_tasks(
            warehouse.spark, DailyTable(warehouse, RAW, "ingestion_date").size()
        ):
            build_results = build_marts(warehouse, warehouse).report.collect()
            built_models = [row.model for row in build_results if row.status == SUCCESS]
            # Counting a view scans every column of the raw table, so reuse the row counts from the data test pass.
            counts = (
                dict(get_test_result().row_counts)
                if len(built_models) == len(build_results)
                else {}
            )
            counts |= row_counts(
                warehouse, [model for model in built_models if model not in counts]
            )
        return [(counts.get(row.model), row.status) for row in build_results]

    def test_models() -> _TaskResults:
        get_test_result().store_failing_values(warehouse)
        return _summarize_failures(get_test_result())

    tasks = (
        ("ingest", _SOURCE_TABLES, ingest_files),
        ("build", MODELS, build_models),
        ("test", ["failed_tests"], test_models),
        (
            "verify",
            ["failed_checks"],
            lambda: _summarize_failures(
                run_health_checks(warehouse, warehouse, min_raw_rows)
            ),
        ),
    )
    report_rows, failed_tasks = [], []
    with sole_run(warehouse):
        for task_name, items, task_fn in tasks:
            results = (
                [(None, SKIPPED)] * len(items)
                if failed_tasks
                else _run_task(task_name, items, task_fn)
            )
            report_rows += [
                (task_name, item, *result)
                for item, result in zip(items, results, strict=True)
            ]
            if any(status == FAILED for _, status in results):
                failed_tasks.append(task_name)
    report_df = create_small_df(
        warehouse.spark,
        report_rows,
        "task string, item string, observed bigint, status string",
    )
    return JobResult(report_df, tuple(failed_tasks))


def _run_task(
    task_name: str, items: Sequence[str], task_fn: Callable[[], _TaskResults]
) -> _TaskResults:
    try:
        return task_fn()
    except Exception:
        log.exception("The %s task failed.", task_name)
        return [(None, FAILED)] * len(items)


def _summarize_failures(result: JobResult) -> _TaskResults:
    for failure in result.failures:
        log.error("%s failed.", failure)
    return [(len(result.failures), FAILED if result.failures else SUCCESS)]
