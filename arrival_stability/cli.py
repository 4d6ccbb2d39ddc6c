"""Command-line interface with one subcommand per job. Exits with status 1 if the job fails or its input is invalid."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from arrival_stability import tables
from arrival_stability.model import examples
from arrival_stability.model.confidence import BoostingParams, ModelNotFoundError
from arrival_stability.model.stability import feature_stability
from arrival_stability.operators import exploration, series, stops
from arrival_stability.operators.departures import (
    IngestionRun,
    validate_files,
    flatten_departures,
)
from arrival_stability.operators.quality import MissingColumnsError
from arrival_stability.plans import (
    archive,
    build,
    colors,
    freshness,
    history,
    incremental,
    ingest,
    reports,
    training,
)
from arrival_stability.plans.data_tests import run_data_tests
from arrival_stability.plans.health import MIN_RAW_ROWS, run_health_checks
from arrival_stability.plans.outcome import JobFailedError, JobResult
from arrival_stability.plans.refresh import scheduled_refresh
from arrival_stability.plans.scoring import score_history
from arrival_stability.plans.stops import publish_stop_catalog
from arrival_stability.session import build_session, materialize
from arrival_stability.sources.color_files import read_color_files
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.lease import NamespaceLockedError, sole_run
from arrival_stability.sources.warehouse import SchemaMismatchError, Warehouse
from arrival_stability.streaming import (
    alerts,
    closing,
    drift,
    observations,
    scoring,
    sessions,
)
from arrival_stability.streaming.ingest import stream_ingest
from arrival_stability.streaming.runner import StreamConfig

log = logging.getLogger("arrival_stability")

MAX_DISPLAY_ROWS = 50

_EXPECTED_ERRORS = (
    JobFailedError,
    MissingColumnsError,
    ModelNotFoundError,
    NamespaceLockedError,
    SchemaMismatchError,
    examples.InsufficientExamplesError,
    reports.NoMetricsError,
)

_RAW_STREAMS = {
    "observations": observations.stream_distinct_observations,
    "board": observations.stream_departure_board,
    "route-windows": observations.stream_route_windows,
    "drift-metrics": drift.stream_drift_metrics,
    "route-trust": drift.stream_route_trust,
    "jump-alerts": alerts.stream_jump_alerts,
    "polling-sessions": sessions.stream_polling_sessions,
    "finished-series": closing.stream_finished_series,
}

_OPTIONS = {
    "namespace": {
        "required": True,
        "help": "schema or catalog.schema to work in; created if absent",
    },
    "location": {
        "help": "folder for the tables of a namespace that is not in the catalog yet"
    },
    "source-namespace": {
        "help": "where the raw, audit and colour tables are, if not in the namespace"
    },
    "landing": {"required": True, "help": "folder in which envelopes land"},
    "packed": {
        "action": "store_true",
        "help": "the landing folder holds Parquet packs, as `archive` writes",
    },
    "run-id": {"help": "id of the ingestion run; by default a new one"},
    "stored-run-id": {"required": True, "help": "id of a run that is in the raw table"},
    "overrides": {
        "help": "Parquet with the entry_no, stop_id and stop_name of hand-kept names"
    },
    "color-files": {"help": "the colour file, or a folder of its versions"},
    "color-folder": {
        "required": True,
        "help": "folder that holds the versions of the colour file",
    },
    "responses": {"required": True, "help": "Parquet log of the feed's answers"},
    "stop-details": {
        "required": True,
        "help": "Parquet log of the feed's stop descriptions",
    },
    "configured": {
        "required": True,
        "help": "Parquet with the stop_id of stops that are always polled",
    },
    "max-stops": {
        "type": int,
        "default": stops.MAX_DISCOVERED_STOPS,
        "help": "stop groups to discover",
    },
    "min-raw-rows": {
        "type": int,
        "default": MIN_RAW_ROWS,
        "help": "fewest raw rows that are healthy",
    },
    "min-snapshots": {
        "type": int,
        "default": series.MIN_SNAPSHOTS,
        "help": "fewest rows that make a series",
    },
    "top": {
        "type": int,
        "default": exploration.TOP_N,
        "help": "length of the top lists",
    },
    "min-trips": {
        "type": int,
        "default": exploration.MIN_TRIPS,
        "help": "fewest series in a profile",
    },
    "featured-route": {
        "default": "",
        "help": "text that the featured trip's route name should contain",
    },
    "threshold": {
        "type": float,
        "default": examples.SHIFT_THRESHOLD_MINUTES,
        "help": "minutes that are a shift",
    },
    "min-training-rows": {
        "type": int,
        "default": examples.MIN_TRAINING_ROWS,
        "help": "fewest examples",
    },
    "trees": {
        "type": int,
        "default": BoostingParams.trees,
        "help": "number of boosted trees",
    },
    "max-examples": {
        "type": int,
        "help": "most examples that the trees learn from; by default all",
    },
    "table": {"default": tables.RAW, "help": "table of snapshots to score"},
    "at": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601 time of the check, in UTC unless it says; by default now",
    },
    "warn-after": {
        "type": float,
        "default": freshness.WARN_AFTER_MINUTES,
        "help": "minutes of age that warn",
    },
    "error-after": {
        "type": float,
        "default": freshness.ERROR_AFTER_MINUTES,
        "help": "minutes of age that fail",
    },
    "save-model": {"help": "new folder in which to store the fitted model"},
    "model": {"required": True, "help": "folder of a model stored by `train`"},
    "stream": {
        "required": True,
        "choices": list(_RAW_STREAMS),
        "help": "which table to keep current",
    },
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "every": {
        "help": 'batch interval such as "2 minutes"; without it, stop once caught up'
    },
    "files-per-batch": {"type": int, "help": "most files in one batch"},
}

Command = Callable[[Warehouse, Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    warehouse = Warehouse.open(build_session(), options.namespace, options.location)
    try:
        options.run(warehouse, options)
    except _EXPECTED_ERRORS as expected_error:
        log.error("%s", expected_error)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("TABLE_OR_VIEW_NOT_FOUND", "PATH_NOT_FOUND"):
            raise
        log.error("Not found: %s", ", ".join(error.getMessageParameters().values()))
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arrival-stability", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in ("namespace", "location", *option_names):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler)
    return parser


def _register_command(name: str, *option_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, option_names)
        return handler

    return register


_INGESTION_OPTIONS = ("landing", "packed", "overrides", "run-id")
_TRAINING_OPTIONS = ("threshold", "min-training-rows", "trees", "max-examples")
_FILE_STREAM_OPTIONS = ("landing", "packed", "checkpoint", "every", "files-per-batch")


@_register_command("refresh", *_INGESTION_OPTIONS, "color-files", "min-raw-rows")
def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Ingest, build, test and verify. Intended to run every 30 minutes."""
    result = scheduled_refresh(
        warehouse,
        _get_landing_folder(options),
        color_files=_load_color_files(warehouse, options),
        overrides=_load_overrides(warehouse, options),
        min_raw_rows=options.min_raw_rows,
        run=_get_run(options),
    )
    _handle_outcome(result)


@_register_command("ingest", *_INGESTION_OPTIONS)
def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Append newly landed files to the raw and audit tables, and print the run ID."""
    with sole_run(warehouse):
        print(
            ingest.ingest(
                warehouse,
                _get_landing_folder(options),
                _get_run(options),
                _load_overrides(warehouse, options),
            ).id
        )


@_register_command("merge", *_INGESTION_OPTIONS)
def _merge(warehouse: Warehouse, options: Namespace) -> None:
    """Insert landed observations that are not already in the raw table."""
    with sole_run(warehouse):
        _show_rows(
            history.merge_landed_files(
                warehouse,
                _get_landing_folder(options),
                _get_run(options),
                _load_overrides(warehouse, options),
            )
        )


@_register_command("quarantine", "landing", "packed")
def _quarantine(warehouse: Warehouse, options: Namespace) -> None:
    """Quarantine the invalid departures and values that cause landed files to be rejected."""
    _show_rows(
        ingest.quarantine_invalid_departures(warehouse, _get_landing_folder(options))
    )


@_register_command("load-colors", "color-files")
def _load_colors(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite the colour table with the latest valid version of the colour file."""
    _show_rows(
        colors.load_route_colors(warehouse, _load_color_files(warehouse, options))
    )


@_register_command("build", "source-namespace")
def _build(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild all views and marts."""
    source_warehouse = _get_source_warehouse(warehouse, options)
    source_warehouse.ensure(tables.ROUTE_COLORS, tables.ROUTE_COLORS_SCHEMA)
    with sole_run(warehouse):
        _handle_outcome(build.build_marts(source_warehouse, warehouse))


@_register_command("test", "source-namespace")
def _test(warehouse: Warehouse, options: Namespace) -> None:
    """Run the data tests and store the failing values."""
    source_warehouse = _get_source_warehouse(warehouse, options)
    build.restore_views(source_warehouse, warehouse)
    result = run_data_tests(source_warehouse, warehouse)
    with sole_run(warehouse):
        _show_rows(result.store_failing_values(warehouse))
    _handle_outcome(result)


@_register_command("freshness", "at", "warn-after", "error-after")
def _check_freshness(warehouse: Warehouse, options: Namespace) -> None:
    """Check the freshness of the raw and audit tables."""
    check_time = options.at or datetime.now(UTC)
    check_time = check_time.replace(tzinfo=check_time.tzinfo or UTC)
    _handle_outcome(
        freshness.check_freshness(
            warehouse, [check_time], options.warn_after, options.error_after
        )
    )


@_register_command("verify", "source-namespace", "min-raw-rows")
def _verify(warehouse: Warehouse, options: Namespace) -> None:
    """Run the health checks."""
    source_warehouse = _get_source_warehouse(warehouse, options)
    build.restore_views(source_warehouse, warehouse)
    _handle_outcome(
        run_health_checks(source_warehouse, warehouse, options.min_raw_rows)
    )


@_register_command("review")
def _review(warehouse: Warehouse, _: Namespace) -> None:
    """Report feed coverage, the most recent audit rows and the latest run."""
    _publish_report(
        reports.IngestionReport(
            warehouse.read(tables.RAW), warehouse.read(tables.AUDIT)
        ),
        warehouse,
    )


@_register_command("explore", "top", "min-trips", "featured-route")
def _explore(warehouse: Warehouse, options: Namespace) -> None:
    """Report summary metrics, the drift distribution, profiles and a featured trip."""
    _publish_report(
        reports.build_exploration_report(
            warehouse, options.top, options.min_trips, options.featured_route
        ),
        warehouse,
    )


@_register_command("dashboard")
def _dashboard(warehouse: Warehouse, _: Namespace) -> None:
    """Publish the dashboard's summary metrics and datasets."""
    _publish_report(reports.Dashboard(warehouse), warehouse)


@_register_command("compact-metrics", "min-snapshots")
def _compact_metrics(warehouse: Warehouse, options: Namespace) -> None:
    """Build the compact drift metrics directly from the raw table."""
    _show_rows(
        build.build_compact_metrics(
            warehouse.read(tables.RAW), warehouse, options.min_snapshots
        )
    )


@_register_command("reconcile")
def _reconcile(warehouse: Warehouse, _: Namespace) -> None:
    """Reconcile the drift mart with the compact metrics and store the result."""
    reconciliation_df = warehouse.replace(
        "drift_metrics_reconciliation", build.reconcile_stored_metrics(warehouse)
    )
    _show_rows(reconciliation_df.groupBy("verdict").count())


@_register_command("start-incremental")
def _init_incremental(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild the marts in the layout required for incremental updates with `absorb`."""
    with sole_run(warehouse):
        incremental.start_incremental(warehouse)
        _handle_outcome(incremental.rebuild_downstream_marts(warehouse))


@_register_command("absorb", "stored-run-id")
def _update_incremental(warehouse: Warehouse, options: Namespace) -> None:
    """Incrementally update the series and days affected by one ingestion run, then rebuild the trust marts."""
    with sole_run(warehouse):
        update_result = incremental.apply_incremental_update(
            warehouse, ingest.read_run_rows(warehouse, options.stored_run_id)
        )
        _show_rows(update_result.changes.groupBy("change").count())
        _handle_outcome(incremental.rebuild_downstream_marts(warehouse))


@_register_command("compact-history")
def _compact_history(warehouse: Warehouse, _: Namespace) -> None:
    """Write a deduplicated copy of the raw table."""
    history.compact_history(warehouse.read(tables.RAW), warehouse)


@_register_command("backfill", "stop-details")
def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Write a copy of the raw table with missing stop metadata backfilled."""
    stop_details_df = warehouse.spark.read.parquet(options.stop_details)
    _show_rows(
        history.backfill_stop_metadata(
            warehouse.read(tables.RAW), stop_details_df, warehouse
        )
    )


@_register_command("archive", "responses", "stop-details", "landing")
def _archive(warehouse: Warehouse, options: Namespace) -> None:
    """Wrap departure responses in envelopes, write them to the landing folder as Parquet, and record poll outcomes."""
    responses_df, stop_details_df = map(
        warehouse.spark.read.parquet, (options.responses, options.stop_details)
    )
    landing = LandingFolder(options.landing, packed=True)
    _show_rows(
        archive.archive_responses(
            responses_df, stop_details_df, landing, warehouse
        ).outcomes
    )


@_register_command("export-colors", "responses", "color-folder")
def _export_colors(warehouse: Warehouse, options: Namespace) -> None:
    """Export the colour file from the feed's route groups."""
    colors.export_route_colors(
        warehouse.spark.read.parquet(options.responses), options.color_folder
    )


@_register_command("stop-catalog", "stop-details")
def _build_stop_catalog(warehouse: Warehouse, options: Namespace) -> None:
    """Store the latest metadata for each stop."""
    _show_rows(
        publish_stop_catalog(
            warehouse.spark.read.parquet(options.stop_details), warehouse
        )
    )


@_register_command("stops-to-poll", "configured", "responses", "max-stops")
def _build_stops_to_poll(warehouse: Warehouse, options: Namespace) -> None:
    """Store the union of the configured stops and those discovered in the feed's latest stop list."""
    configured_df, stop_lists_df = map(
        warehouse.spark.read.parquet, (options.configured, options.responses)
    )
    _show_rows(
        warehouse.replace(
            "stops_to_poll",
            stops.get_stops_to_poll(configured_df, stop_lists_df, options.max_stops),
        )
    )


@_register_command("train", *_TRAINING_OPTIONS, "save-model")
def _train(warehouse: Warehouse, options: Namespace) -> None:
    """Train the confidence model and publish its evaluation report."""
    training_args = (
        options.threshold,
        options.min_training_rows,
        _get_boosting_config(options),
    )
    report = training.train_confidence_model(warehouse, *training_args)
    if options.save_model:
        report.model.save(options.save_model)
    _publish_report(report, warehouse)


@_register_command("review-model", "model", "threshold")
def _review_model(warehouse: Warehouse, options: Namespace) -> None:
    """Evaluate a saved confidence model without retraining it."""
    _publish_report(
        training.evaluate_saved_model(warehouse, options.model, options.threshold),
        warehouse,
    )


@_register_command("score", "model", "table", "threshold")
def _score(warehouse: Warehouse, options: Namespace) -> None:
    """Batch-score a snapshot table with a saved confidence model."""
    _show_rows(
        score_history(warehouse, options.model, options.table, options.threshold)
        .groupBy("prediction")
        .count()
    )


@_register_command("feature-stability", "landing", "packed")
def _measure_feature_stability(warehouse: Warehouse, options: Namespace) -> None:
    """Measure and store feature drift between the raw table and the files in a landing folder."""
    landed_df = materialize(
        flatten_departures(
            validate_files(_get_landing_folder(options).read(warehouse.spark)),
            IngestionRun(),
        )
    )
    baseline_df, current_df = map(
        examples.shift_examples, (warehouse.read(tables.RAW), landed_df)
    )
    _show_rows(
        warehouse.replace(
            "feature_stability", feature_stability(baseline_df, current_df)
        )
    )


@_register_command("forward-test", *_TRAINING_OPTIONS)
def _forward_test(warehouse: Warehouse, options: Namespace) -> None:
    """Train a confidence model on earlier trips and evaluate it on the most recent days."""
    training_args = (
        options.threshold,
        options.min_training_rows,
        _get_boosting_config(options),
    )
    _publish_report(training.forward_test(warehouse, *training_args), warehouse)


@_register_command("learn-correction", "min-training-rows")
def _train_correction(warehouse: Warehouse, options: Namespace) -> None:
    """Report the error of the estimates with and without a learned correction."""
    _publish_report(
        training.learn_correction(warehouse, options.min_training_rows), warehouse
    )


@_register_command("stream-ingest", *_FILE_STREAM_OPTIONS, "overrides")
def _stream_ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Ingest envelopes as they arrive in the landing folder."""
    stream_kwargs = {
        "overrides": _load_overrides(warehouse, options),
        "files_per_batch": options.files_per_batch,
    }
    stream_ingest(
        _get_landing_folder(options), warehouse, _get_schedule(options), **stream_kwargs
    ).awaitTermination()


@_register_command("stream-scores", *_FILE_STREAM_OPTIONS, "model")
def _stream_scores(warehouse: Warehouse, options: Namespace) -> None:
    """Score estimates with a saved model as they arrive in the landing folder."""
    scoring.stream_shift_scores(
        _get_landing_folder(options),
        warehouse,
        _get_schedule(options),
        options.model,
        files_per_batch=options.files_per_batch,
    ).awaitTermination()


@_register_command(
    "follow", "stream", "source-namespace", "checkpoint", "every", "files-per-batch"
)
def _stream_live_table(warehouse: Warehouse, options: Namespace) -> None:
    """Update a live table as rows are appended to the raw table."""
    raw_stream = _get_source_warehouse(warehouse, options).read_stream(
        tables.RAW, options.files_per_batch
    )
    _RAW_STREAMS[options.stream](
        raw_stream, warehouse, _get_schedule(options)
    ).awaitTermination()


def _get_source_warehouse(warehouse: Warehouse, options: Namespace) -> Warehouse:
    return (
        Warehouse.open(warehouse.spark, options.source_namespace)
        if options.source_namespace
        else warehouse
    )


def _get_landing_folder(options: Namespace) -> LandingFolder:
    return LandingFolder(options.landing, options.packed)


def _get_run(options: Namespace) -> IngestionRun:
    return IngestionRun(options.run_id) if options.run_id else IngestionRun()


def _get_boosting_config(options: Namespace) -> BoostingParams:
    return BoostingParams(trees=options.trees, max_examples=options.max_examples)


def _get_schedule(options: Namespace) -> StreamConfig:
    return StreamConfig(options.checkpoint, options.every)


def _load_overrides(warehouse: Warehouse, options: Namespace) -> DataFrame | None:
    return (
        warehouse.spark.read.parquet(options.overrides) if options.overrides else None
    )


def _load_color_files(warehouse: Warehouse, options: Namespace) -> DataFrame | None:
    return (
        read_color_files(warehouse.spark, options.color_files)
        if options.color_files
        else None
    )


def _handle_outcome(result: JobResult) -> None:
    _show_rows(result.report)
    result.raise_on_failure()


def _publish_report(report: reports.Report, warehouse: Warehouse) -> None:
    for section, df in report.deliver(warehouse).items():
        print(f"{report.NAME}_{section}")
        _show_rows(df)


def _show_rows(df: DataFrame) -> None:
    """Print the first rows of a result. Tables are unordered, so sort by any rank, bin or fetch time columns."""
    sort_columns = [
        name
        for name in ("sort_rank", "bin_no", tables.FETCHED_AT)
        if name in df.columns
    ]
    (df.orderBy(*sort_columns) if sort_columns else df).show(
        MAX_DISPLAY_ROWS, truncate=60
    )
