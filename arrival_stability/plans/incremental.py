"""Incrementally update the drift metrics and the daily stop summary without rescanning the history.

Per-slice partial aggregates are stored alongside the metrics. New rows invalidate only their own slices,
which are recomputed from the rows of those days; the series are then re-merged from their slices. As a
result, a placeholder trip that recurs for years only requires its raw rows for the current day. An index
records which date partitions hold each series' slices and metrics, so all other partitions are pruned.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability import tables
from arrival_stability.functions.clock import to_utc_date
from arrival_stability.operators.joins import (
    build_key_lookup,
    null_safe_join,
    semi_join,
    anti_join,
)
from arrival_stability.operators.marts import build_daily_stop_summary
from arrival_stability.operators.series import (
    SERIES_KEY,
    filter_complete_snapshots,
    aggregate_metric_slices,
    merge_metric_slices,
    sightings,
)
from arrival_stability.operators.timeline import slice_number
from arrival_stability.plans.build import build_marts
from arrival_stability.plans.outcome import JobFailedError, JobResult
from arrival_stability.session import materialize, small_tasks
from arrival_stability.sources.daily_table import DailyTable, collect_distinct_days
from arrival_stability.sources.day_index import DayIndex
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.tables import (
    DAILY_STOPS,
    DRIFT_METRICS,
    FETCHED_AT,
    RAW,
    STOP_ATTRIBUTES,
)

DRIFT_SLICES = "departure_drift_slices"

_PARTITION_COLUMNS = {
    DRIFT_SLICES: "slice_date",
    DRIFT_METRICS: "first_ingestion_date",
    DAILY_STOPS: "service_date",
}
_SORT_COLUMNS = {DRIFT_SLICES: "trip_id"}


@dataclass(frozen=True)
class MetricsUpdate:
    """An upsert of new metrics for the series that gained rows, each marked `inserted` or `updated`.

    `days` holds the service dates of these series, both before and after the update.
    """

    metrics: DailyTable
    changes: DataFrame
    days: set[date]

    def revised_days(self) -> DataFrame:
        """Return all metrics for `days` as they will be after the update is applied."""
        unchanged = anti_join(
            self.metrics.read(self.days), self.changes.select(*SERIES_KEY)
        )
        return unchanged.unionByName(self.changes.drop("change"))

    def apply(self) -> None:
        """Upsert the changes into the metrics table by overwriting the affected partitions."""
        self.metrics.replace_days(self.revised_days(), self.days)


def start_incremental(warehouse: Warehouse, *, with_summary: bool = True) -> None:
    """Build the slices, metrics and daily stop summary from the raw table, partitioned for `apply_incremental_update`."""

    def rebuild_table(name: str, df: DataFrame) -> DailyTable:
        return DailyTable.rebuild(
            warehouse, name, _PARTITION_COLUMNS[name], df, _SORT_COLUMNS.get(name)
        )

    with small_tasks(warehouse.spark, _get_raw_size_bytes(warehouse)):
        slices = rebuild_table(
            DRIFT_SLICES,
            _build_dated_slices(sightings(warehouse.read(RAW), STOP_ATTRIBUTES)),
        )
        _open_day_index(slices, rebuild=True)
        metrics = rebuild_table(
            DRIFT_METRICS, merge_metric_slices(slices.read())
        ).read()
        if with_summary:
            rebuild_table(DAILY_STOPS, build_daily_stop_summary(metrics))


def apply_incremental_update(
    warehouse: Warehouse, new_rows: DataFrame, computed_at: datetime | None = None
) -> MetricsUpdate:
    """Update the tables built by `start_incremental` with rows just appended to the raw table.

    Series without new rows keep their stored values, and partitions without a changed series are not rewritten.
    The metrics are written last, so a retry before that write finds the same changes and one after it finds none.
    """
    if not all(
        warehouse.is_laid_out_by(name, _PARTITION_COLUMNS[name])
        for name in (DRIFT_SLICES, DRIFT_METRICS)
    ):
        raise JobFailedError(
            "The metrics are not laid out for updates. Run start_incremental first."
        )
    new_snapshots = filter_complete_snapshots(new_rows)
    fetch_days = collect_distinct_days(new_snapshots, to_utc_date(FETCHED_AT))
    observations = sightings(
        warehouse.read(RAW).filter(F.col("ingestion_date").isin(fetch_days)),
        STOP_ATTRIBUTES,
    )
    with small_tasks(warehouse.spark, _get_raw_size_bytes(warehouse, fetch_days)):
        update = compute_metrics_update(
            warehouse, new_snapshots, fetch_days, observations, computed_at=computed_at
        )
        if warehouse.exists(DAILY_STOPS):
            summary = build_daily_stop_summary(update.revised_days())
            _open(warehouse, DAILY_STOPS, summary).replace_days(summary, update.days)
        update.apply()
    return update


def rebuild_downstream_marts(warehouse: Warehouse) -> JobResult:
    """Rebuild the daily route summary and the trust marts from the stored metrics, without reading the raw table."""
    warehouse.ensure(tables.ROUTE_COLORS, tables.ROUTE_COLORS_SCHEMA)
    return build_marts(
        warehouse,
        warehouse,
        (tables.STAGED_COLORS, tables.DAILY_ROUTES, *tables.TRUST_MARTS),
    )


def compute_metrics_update(
    warehouse: Warehouse,
    new_snapshots: DataFrame,
    fetch_days: Collection[date],
    observations: DataFrame,
    *,
    table_prefix: str = "",
    computed_at: datetime | None = None,
) -> MetricsUpdate:
    """Recompute and store the slices affected by `new_snapshots`, and return the resulting metrics changes.

    `observations` must contain all observations for `fetch_days`, including those from `new_snapshots`.
    """
    slice_column = {"slice_no": slice_number(FETCHED_AT)}
    stale_slice_keys = build_key_lookup(
        new_snapshots.withColumns(slice_column), [*SERIES_KEY, *slice_column]
    )
    recomputed_slices = materialize(
        _build_dated_slices(
            semi_join(observations.withColumns(slice_column), stale_slice_keys)
        )
    )
    slices = _open(warehouse, DRIFT_SLICES, recomputed_slices, table_prefix)
    index = _open_day_index(slices)
    index.add(recomputed_slices)
    slices.replace_rows(stale_slice_keys, recomputed_slices, fetch_days)

    affected_keys = stale_slice_keys.select(*SERIES_KEY)
    series_slices, scanned_days = index.search(affected_keys, fetch_days)
    new_metrics = merge_metric_slices(series_slices, computed_at=computed_at)
    metrics = _open(warehouse, DRIFT_METRICS, new_metrics, table_prefix)
    stored_metrics = semi_join(metrics.read(scanned_days), affected_keys).selectExpr(
        *SERIES_KEY,
        "update_count AS stored_count",
        "first_ingestion_date AS stored_day",
    )
    changes = materialize(
        null_safe_join(new_metrics, stored_metrics, SERIES_KEY, "left")
        .filter("update_count IS DISTINCT FROM stored_count")
        .withColumn(
            "change", F.when(F.isnull("stored_count"), "inserted").otherwise("updated")
        )
    )
    affected_days = collect_distinct_days(
        changes,
        F.explode(F.array_compact(F.array("first_ingestion_date", "stored_day"))),
    )
    return MetricsUpdate(
        metrics, changes.drop("stored_count", "stored_day"), affected_days
    )


def _get_raw_size_bytes(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> int:
    return DailyTable(warehouse, RAW, "ingestion_date").size(days)


def _build_dated_slices(observations: DataFrame) -> DataFrame:
    return aggregate_metric_slices(observations).withColumn(
        "slice_date", to_utc_date("first_ingestion_timestamp")
    )


def _open(
    warehouse: Warehouse, name: str, template_df: DataFrame, prefix: str = ""
) -> DailyTable:
    return DailyTable.open(
        warehouse,
        prefix + name,
        _PARTITION_COLUMNS[name],
        template_df.schema,
        _SORT_COLUMNS.get(name),
    )


def _open_day_index(slices: DailyTable, rebuild: bool = False) -> DayIndex:
    """Open the partition index for the slices and metrics tables.

    A series' metrics are partitioned by the first day of one of its slices, so one index serves both tables.
    """
    return DayIndex.open(
        slices, SERIES_KEY, _PARTITION_COLUMNS[DRIFT_METRICS], rebuild=rebuild
    )
