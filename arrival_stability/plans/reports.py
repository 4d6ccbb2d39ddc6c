"""Reporting jobs for exploratory analysis, the dashboard and ingestion monitoring."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame

from arrival_stability import tables
from arrival_stability.operators import dashboard, exploration, monitoring
from arrival_stability.plans.parallel import run_in_parallel
from arrival_stability.sources.warehouse import Warehouse


class NoMetricsError(ValueError):
    """Raised when the drift metrics table is empty because no trip has two observations yet."""


class Report:
    """Base class for a group of related DataFrames. Each name in `PARTS` is a lazily computed attribute."""

    NAME: ClassVar[str]
    PARTS: ClassVar[tuple[str, ...]]

    def deliver(self, warehouse: Warehouse) -> dict[str, DataFrame]:
        """Write each part to the table `<NAME>_<part>` for charting, and return the DataFrames keyed by part name."""

        def write_part(part: str) -> DataFrame:
            return warehouse.replace(f"{self.NAME}_{part}", getattr(self, part))

        return dict(
            zip(
                self.PARTS,
                run_in_parallel(warehouse.spark, write_part, self.PARTS),
                strict=True,
            )
        )


@dataclass(frozen=True)
class ExplorationReport(Report):
    """Summary metrics, the drift distribution, route and stop profiles, and one featured trip."""

    metrics: DataFrame
    raw: DataFrame
    top_count: int = exploration.TOP_N
    min_trips: int = exploration.MIN_TRIPS
    featured_route: str = ""

    NAME = "exploration"
    PARTS = (
        "overview",
        "featured_lifecycle",
        "histogram",
        "quantiles",
        "route_profile",
        "stop_profile",
        "top_routes",
        "top_stops",
    )

    @cached_property
    def overview(self) -> DataFrame:
        return exploration.build_overview(self.metrics, self.raw)

    @cached_property
    def featured_lifecycle(self) -> DataFrame:
        return exploration.build_featured_trip_lifecycle(
            self.metrics, self.raw, self.featured_route
        )

    @cached_property
    def histogram(self) -> DataFrame:
        return exploration.compute_drift_histogram(self.metrics)

    @cached_property
    def quantiles(self) -> DataFrame:
        return exploration.compute_exact_drift_quantiles(self.metrics)

    @cached_property
    def route_profile(self) -> DataFrame:
        return exploration.profile_route_drift(self.metrics, self.min_trips)

    @cached_property
    def stop_profile(self) -> DataFrame:
        return exploration.profile_stop_drift(self.metrics, self.min_trips)

    @cached_property
    def top_routes(self) -> DataFrame:
        return exploration.get_top_drift_routes(
            self.metrics, self.top_count, self.min_trips
        )

    @cached_property
    def top_stops(self) -> DataFrame:
        return exploration.get_top_drift_stops(
            self.metrics, self.top_count, self.min_trips
        )


def build_exploration_report(
    warehouse: Warehouse,
    top_count: int = exploration.TOP_N,
    min_trips: int = exploration.MIN_TRIPS,
    featured_route: str = "",
) -> ExplorationReport:
    """Build the exploration report from a namespace's drift metrics table. Raises `NoMetricsError` if it is empty."""
    metrics_df = warehouse.read(tables.DRIFT_METRICS)
    if metrics_df.isEmpty():
        raise NoMetricsError(
            f"{tables.DRIFT_METRICS} is empty. Ingest more polls and build again."
        )
    return ExplorationReport(
        metrics_df, warehouse.read(tables.RAW), top_count, min_trips, featured_route
    )


@dataclass(frozen=True)
class Dashboard(Report):
    """Headline metrics and the route, stop and heatmap feeds, built from a namespace's trust score marts."""

    warehouse: Warehouse

    NAME = "dashboard"
    PARTS = ("headline", "routes", "stops", "heatmap")

    @cached_property
    def headline(self) -> DataFrame:
        return dashboard.build_headline_metrics(
            self.warehouse.read(tables.ROUTE_SCORES)
        )

    @cached_property
    def routes(self) -> DataFrame:
        return dashboard.build_route_feed(self.warehouse.read(tables.ROUTE_SCORES))

    @cached_property
    def stops(self) -> DataFrame:
        return dashboard.build_stop_feed(self.warehouse.read(tables.STOP_SCORES))

    @cached_property
    def heatmap(self) -> DataFrame:
        return dashboard.build_heatmap_feed(self.warehouse.read(tables.HEATMAP))


@dataclass(frozen=True)
class IngestionReport(Report):
    """Diagnostics to review after the health checks: feed coverage, recent audit rows and details of the latest run."""

    raw: DataFrame
    audit: DataFrame

    NAME = "review"
    PARTS = ("coverage", "recent_audit", "run_rows", "run_audit")

    @cached_property
    def coverage(self) -> DataFrame:
        return monitoring.summarize_feed_coverage(self.raw)

    @cached_property
    def recent_audit(self) -> DataFrame:
        return monitoring.recent_audit(self.audit)

    @cached_property
    def run_id(self) -> str | None:
        return monitoring.get_latest_run_id(self.audit)

    @cached_property
    def run_rows(self) -> DataFrame:
        return monitoring.preview_run(self.raw, self.run_id)

    @cached_property
    def run_audit(self) -> DataFrame:
        return monitoring.preview_run_audit(self.audit, self.run_id)
