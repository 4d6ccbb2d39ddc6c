"""Queries that replay the full history through each streaming job, including a restart, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrival_stability import tables
from arrival_stability.operators.live import BOARD_KEY
from arrival_stability.operators.monitoring import summarize_ingestion_by_stop
from arrival_stability.operators.series import SERIES_KEY
from arrival_stability.plans.training import train_confidence_model
from arrival_stability.queries.inputs import (
    QUERY_TIME,
    create_warehouse_with_tables,
    open_landing_folder,
    read_name_overrides,
    read_raw_table,
)
from arrival_stability.session import new_scratch_path
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.streaming import (
    alerts,
    closing,
    drift,
    ingest,
    observations,
    scoring,
    sessions,
)
from arrival_stability.streaming.replay import RawStreamJob, replay_files, replay_raw

# These columns are only needed by jobs that must distinguish exact duplicates from other rows.
_DESCRIPTIVE_COLUMNS = (
    *tables.STOP_ATTRIBUTES,
    "recordedtime",
    "response_time",
    "raw_departure_json",
)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the files and rows written by streaming ingestion for each polled stop."""
    warehouse = Warehouse.scratch(spark)
    overrides = read_name_overrides(spark, folder)
    replay_files(
        open_landing_folder(folder).read(spark),
        lambda landing, schedule: ingest.stream_ingest(
            landing, warehouse, schedule, overrides=overrides, run_time=QUERY_TIME
        ),
        deliveries=3,
    )
    return summarize_ingestion_by_stop(
        warehouse.read(tables.RAW), warehouse.read(tables.AUDIT)
    )


def stream_shift_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model on the history, then return its trust score for each landed ETA."""
    warehouse = create_warehouse_with_tables(spark, folder, tables.RAW)
    model_path = new_scratch_path(spark, "model")
    train_confidence_model(warehouse).model.save(model_path)
    replay_files(
        open_landing_folder(folder).read(spark),
        lambda landing, schedule: scoring.stream_shift_scores(
            landing, warehouse, schedule, model_path, run_time=QUERY_TIME
        ),
    )
    return warehouse.read(scoring.SNAPSHOT_SCORES).select(*scoring.SCORE_COLUMNS)


def stream_distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations deduplicated across repeated deliveries."""
    warehouse = _replay_into_warehouse(
        _read_slim_raw(spark, folder), observations.stream_distinct_observations
    )
    return warehouse.read(observations.OBSERVATIONS).drop("fetch_date")


def stream_departure_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest ETA and the observed ETA range for each departure."""
    board_df = _replay_into_warehouse(
        _read_slim_raw(spark, folder), observations.stream_departure_board
    ).read(observations.BOARD)
    return board_df.select(*BOARD_KEY, *board_df.drop(*BOARD_KEY).columns)


def stream_route_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's volume, tracking and offset metrics per 30-minute window."""
    warehouse = _replay_into_warehouse(
        _read_slim_raw(spark, folder), observations.stream_route_windows
    )
    return warehouse.read(observations.ROUTE_WINDOWS).drop("window_date")


def stream_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the polls at which an ETA changed by at least three minutes."""
    return (
        _replay_into_warehouse(_read_slim_raw(spark, folder), alerts.stream_jump_alerts)
        .read(alerts.JUMP_ALERTS)
        .drop("fetch_date")
    )


def stream_polling_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stop's sessions of continuous polling data and the gaps between them."""
    warehouse = _replay_into_warehouse(
        _read_slim_raw(spark, folder), sessions.stream_polling_sessions
    )
    return warehouse.read(sessions.POLLING_SESSIONS).drop("end_date")


def stream_close_finished_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return final metrics for departures that have left the feed, with counts of late-arriving observations."""
    return closing.build_finished_series_report(
        _replay_into_warehouse(
            _read_slim_raw(spark, folder), closing.stream_finished_series
        )
    )


def stream_drift_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drift metrics maintained by the streaming job."""
    metrics_df = _replay_into_warehouse(
        read_raw_table(spark, folder), drift.stream_drift_metrics
    ).read(drift.LIVE_METRICS)
    return metrics_df.select(
        *SERIES_KEY,
        "first_ingestion_timestamp",
        "last_ingestion_timestamp",
        "update_count",
        "drift_minutes",
        "net_drift_minutes",
        "monotonicity_violation_count",
        "max_forward_jump_minutes",
        "max_backward_jump_minutes",
        "absolute_eta_movement_minutes",
        "prediction_volatility_minutes",
    )


def stream_route_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route trust scores maintained by the streaming job."""
    return _replay_into_warehouse(
        read_raw_table(spark, folder), drift.stream_route_trust
    ).read(drift.LIVE_ROUTE_TRUST)


def _read_slim_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_table(spark, folder).drop(*_DESCRIPTIVE_COLUMNS)


def _replay_into_warehouse(raw_df: DataFrame, job: RawStreamJob) -> Warehouse:
    warehouse = Warehouse.scratch(raw_df.sparkSession)
    replay_raw(raw_df, job, warehouse)
    return warehouse
