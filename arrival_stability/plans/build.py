"""Rebuild the four views and six marts from the source tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from arrival_stability import tables
from arrival_stability.operators import marts, series, staging
from arrival_stability.operators.reconciliation import reconcile_metrics
from arrival_stability.plans.outcome import JobResult
from arrival_stability.plans.parallel import run_in_parallel
from arrival_stability.session import create_small_df
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.tables import FAILED, SKIPPED, SUCCESS

log = logging.getLogger(__name__)

COMPACT_METRICS_TABLE = "departure_drift_metrics_compact"

# View name -> (SQL template, source relation).
_VIEWS = {
    tables.STAGED_SNAPSHOTS: (staging.STAGED_SNAPSHOTS_SQL, tables.RAW),
    tables.STAGED_AUDIT: (staging.STAGED_AUDIT_SQL, tables.AUDIT),
    tables.STAGED_COLORS: (staging.STAGED_COLORS_SQL, tables.ROUTE_COLORS),
    tables.ETA_UPDATES: (staging.ETA_UPDATES_SQL, tables.STAGED_SNAPSHOTS),
}
MODELS = (*_VIEWS, *tables.MARTS)

# Model -> upstream models. Models not listed here read only source tables.
_MODEL_DEPENDENCIES = {
    tables.ETA_UPDATES: (tables.STAGED_SNAPSHOTS,),
    tables.DAILY_STOPS: (tables.DRIFT_METRICS,),
    tables.DAILY_ROUTES: (tables.DRIFT_METRICS, tables.STAGED_COLORS),
    tables.ROUTE_SCORES: (tables.DRIFT_METRICS, tables.STAGED_COLORS),
    tables.STOP_SCORES: (tables.DRIFT_METRICS,),
    tables.HEATMAP: (tables.DRIFT_METRICS,),
}


def build_marts(
    sources: Warehouse,
    target: Warehouse,
    models: Collection[str] = MODELS,
    computed_at: datetime | None = None,
) -> JobResult:
    """Rebuild the models in `target` and report the materialization and status of each.

    The raw table is aggregated into the metrics once, and the five summaries read the stored metrics. If a
    model fails, only its downstream models are skipped.
    """
    computed_at = computed_at or datetime.now(UTC)
    statuses: dict[str, str] = {}

    def try_build_model(model: str) -> str:
        if any(
            statuses.get(upstream, SUCCESS) != SUCCESS
            for upstream in _MODEL_DEPENDENCIES.get(model, ())
        ):
            return SKIPPED
        try:
            _build_model(model, sources, target, computed_at)
        except Exception:
            log.exception("Building %s failed.", model)
            return FAILED
        return SUCCESS

    for has_dependencies in (False, True):
        layer = [
            model
            for model in models
            if (model in _MODEL_DEPENDENCIES) == has_dependencies
        ]
        statuses.update(
            zip(
                layer,
                run_in_parallel(target.spark, try_build_model, layer),
                strict=True,
            )
        )
    report_rows = [
        (model, _get_materialization(model), statuses[model]) for model in models
    ]
    report = create_small_df(
        target.spark, report_rows, "model string, kind string, status string"
    )
    return JobResult(
        report, tuple(model for model in models if statuses[model] == FAILED)
    )


def restore_views(sources: Warehouse, target: Warehouse) -> None:
    """Recreate the views of a previous build when using the in-memory catalog, which does not persist them."""
    is_in_memory_catalog = (
        target.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    if (
        is_in_memory_catalog
        and target.exists(tables.DRIFT_METRICS)
        and not any(map(target.exists, _VIEWS))
    ):
        sources.ensure(tables.ROUTE_COLORS, tables.ROUTE_COLORS_SCHEMA)
        build_marts(sources, target, tuple(_VIEWS))


def row_counts(warehouse: Warehouse, names: Sequence[str]) -> dict[str, int]:
    """Return the row count of each table or view."""
    counts = run_in_parallel(
        warehouse.spark, lambda name: warehouse.read(name).count(), names
    )
    return dict(zip(names, counts, strict=True))


def count_model_rows(target: Warehouse) -> DataFrame:
    """Report each built model's materialization and row count. Counting the views scans the raw table."""
    report_rows = [
        (model, _get_materialization(model), count)
        for model, count in row_counts(target, MODELS).items()
    ]
    return create_small_df(
        target.spark, report_rows, "model string, kind string, row_count bigint"
    )


def build_compact_metrics(
    raw: DataFrame,
    target: Warehouse,
    min_snapshots: int = series.MIN_SNAPSHOTS,
    computed_at: datetime | None = None,
) -> DataFrame:
    """Run the standalone metrics job. It writes a separate table because its schema differs from the full metrics."""
    metrics = series.compute_compact_drift_metrics(
        raw, min_snapshots=min_snapshots, computed_at=computed_at
    )
    return target.replace(COMPACT_METRICS_TABLE, metrics)


def reconcile_stored_metrics(
    warehouse: Warehouse,
    mart_table: str = tables.DRIFT_METRICS,
    compact_table: str = COMPACT_METRICS_TABLE,
) -> DataFrame:
    """Compare the two metrics tables series by series without modifying either."""
    return reconcile_metrics(warehouse.read(mart_table), warehouse.read(compact_table))


def _get_materialization(model: str) -> str:
    return "view" if model in _VIEWS else "table"


def _build_model(
    model: str, sources: Warehouse, target: Warehouse, computed_at: datetime
) -> None:
    if model in _VIEWS:
        sql_template, relation = _VIEWS[model]
        warehouse = target if relation in MODELS else sources
        target.publish_view(
            model, sql_template.format(source=warehouse.qualified(relation))
        )
    elif model == tables.DRIFT_METRICS:
        target.replace(
            model,
            series.drift_metrics(sources.read(tables.RAW), computed_at=computed_at),
        )
    else:
        target.replace(model, _compute_summary(model, target, computed_at))


def _compute_summary(model: str, target: Warehouse, computed_at: datetime) -> DataFrame:
    metrics = target.read(tables.DRIFT_METRICS)
    match model:
        case tables.DAILY_STOPS:
            return marts.build_daily_stop_summary(metrics)
        case tables.DAILY_ROUTES:
            return marts.build_daily_route_summary(
                metrics, target.read(tables.STAGED_COLORS)
            )
        case tables.ROUTE_SCORES:
            return marts.route_scores(
                metrics, target.read(tables.STAGED_COLORS), computed_at=computed_at
            )
        case tables.STOP_SCORES:
            return marts.build_stop_scores(metrics, computed_at=computed_at)
        case tables.HEATMAP:
            return marts.build_route_stop_heatmap(metrics, computed_at=computed_at)
    raise ValueError(f"There is no model named {model}.")
