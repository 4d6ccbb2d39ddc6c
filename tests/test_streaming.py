"""Tests for the streaming jobs with out-of-order data, failures between writes, and replayed micro-batches."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arrival_stability.operators.series import DATED_SERIES_KEY, SERIES_KEY
from arrival_stability.operators.spans import OBSERVATION_ORDER
from arrival_stability.queries import streams
from arrival_stability.queries.definitions import load_sql_definition
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.streaming import alerts, closing, drift, observations, sessions
from arrival_stability.streaming.ingest import stream_ingest
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import (
    AUDIT,
    FETCHED_AT,
    RAW,
    RAW_SCHEMA,
    SCHEDULED_DEPARTURE,
)
from tests.builders import (
    make_arrow_table,
    at,
    make_departure,
    make_envelope,
    write_landing_files,
    records,
    make_snapshot,
)
from tests.comparison import run_sql
from tests.faults import Stopped, list_partition_files, stop_before_write, unreadable

# (streaming job, output table, number of writes per micro-batch)
JOBS = [
    (observations.stream_distinct_observations, observations.OBSERVATIONS, 1),
    (observations.stream_departure_board, observations.BOARD, 1),
    (observations.stream_route_windows, observations.ROUTE_WINDOWS, 1),
    (alerts.stream_jump_alerts, alerts.JUMP_ALERTS, 2),
    (sessions.stream_polling_sessions, sessions.POLLING_SESSIONS, 3),
    (drift.stream_drift_metrics, drift.LIVE_METRICS, 4),
    (drift.stream_route_trust, drift.LIVE_ROUTE_TRUST, 4),
]


@dataclass(frozen=True)
class FailBeforeCommit(StreamConfig):
    """Processes a micro-batch, then fails before Spark commits it, so the batch is replayed on restart."""

    def start(self, stream_df, apply_batch, output_mode="append"):
        def apply_and_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise Stopped

        return super().start(stream_df, apply_and_fail, output_mode)


class StreamHarness:
    """Runs a streaming job on raw rows delivered through a Parquet file source."""

    def __init__(self, job, warehouse, folder: Path):
        self._job = job
        self._warehouse = warehouse
        self._folder = folder
        self._numbers = itertools.count()
        (folder / "inbox").mkdir()

    def deliver(self, rows: list[dict]) -> StreamHarness:
        file_index = next(self._numbers)
        file_path = self._folder / "inbox" / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(RAW, rows), file_path)
        os.utime(file_path, (0, at("00:00").timestamp() + file_index))
        return self

    def run(
        self, config_cls: type[StreamConfig] = StreamConfig, files_per_batch: int = 100
    ) -> None:
        reader = self._warehouse.spark.readStream.schema(RAW_SCHEMA).option(
            "maxFilesPerTrigger", files_per_batch
        )
        raw_df = reader.parquet(str(self._folder / "inbox"))
        self._job(
            raw_df, self._warehouse, config_cls(str(self._folder / "checkpoint"))
        ).awaitTermination()

    def run_with_stops(self, writes: int) -> None:
        for completed_writes in range(1, writes):
            with stop_before_write(completed_writes):
                self.run()
        with pytest.raises(StreamingQueryException, match="Stopped"):
            self.run(FailBeforeCommit)
        self.run()


@pytest.mark.parametrize(
    ("job", "table", "column", "expected"),
    [
        (drift.stream_drift_metrics, drift.LIVE_METRICS, "update_count", [2, 2, 2, 3]),
        (drift.stream_route_trust, drift.LIVE_ROUTE_TRUST, "avg_drift_minutes", [3]),
        (
            sessions.stream_polling_sessions,
            sessions.POLLING_SESSIONS,
            "polls",
            [2, 2, 2, 3],
        ),
    ],
)
def test_single_row_batch_does_not_read_unrelated_state_partitions(
    warehouse, tmp_path, job, table, column, expected
):
    polls = [(day, minute) for day in (2, 3, 7, 8) for minute in (0, 2)]
    harness = StreamHarness(job, warehouse, tmp_path)
    harness.deliver(
        [
            make_snapshot(at(f"12:0{m}", day), at(f"12:2{m}", day), trip_id=str(day))
            for day, m in polls
        ]
    ).run()
    with unreadable(list_partition_files(warehouse, "2025-03-0[23]")):
        harness.deliver([make_snapshot(at("12:04"), at("12:26"), trip_id="8")]).run()
    assert sorted(row[column] for row in warehouse.read(table).collect()) == expected


def test_late_poll_before_midnight_retracts_next_day_alert(warehouse, tmp_path):
    harness = StreamHarness(alerts.stream_jump_alerts, warehouse, tmp_path)
    harness.deliver(
        [
            make_snapshot(at("23:57", 7), at("00:20")),
            make_snapshot(at("00:01"), at("00:24")),
        ]
    ).run()
    assert warehouse.read(alerts.JUMP_ALERTS).select("jump_minutes").collect() == [(4,)]
    harness.deliver([make_snapshot(at("23:59", 7), at("00:22"))]).run()
    assert warehouse.read(alerts.JUMP_ALERTS).isEmpty()


def test_late_poll_merges_sessions_across_midnight(warehouse, tmp_path):
    harness = StreamHarness(sessions.stream_polling_sessions, warehouse, tmp_path)
    harness.deliver(
        [
            make_snapshot(time, None)
            for time in (at("23:00", 7), at("23:54", 7), at("00:04"))
        ]
    ).run()
    harness.deliver([make_snapshot(at("23:59", 7), None)] * 2).run()
    actual = records(warehouse.read(sessions.POLLING_SESSIONS), "session_start")
    assert [
        (
            row["session_end"],
            row["polls"],
            row["snapshot_rows"],
            row["gap_before_minutes"],
        )
        for row in actual
    ] == [
        (at("23:00", 7), 1, 1, None),
        (at("00:04"), 3, 4, 54),
    ]


def make_empty_snapshots(*fetch_times: str, day: int = 8, **overrides) -> list[dict]:
    return [
        make_snapshot(at(fetch_time, day), None, **overrides)
        for fetch_time in fetch_times
    ]


def group_observations_by_series(rows: list[dict]) -> dict[tuple, set]:
    """Group distinct observations by dated series key, skipping rows with a null stop, trip or timestamp."""
    by_series = defaultdict(set)
    for row in rows:
        if None not in (
            row["stop_id"],
            row["trip_id"],
            *(row[column] for column in OBSERVATION_ORDER),
        ):
            by_series[
                *(row[name] for name in SERIES_KEY), row[SCHEDULED_DEPARTURE].date()
            ].add(tuple(map(row.get, OBSERVATION_ORDER)))
    return by_series


def compute_expected_series_state(rows: list[dict]) -> tuple[dict, dict, dict]:
    """Return the expected closed-series metrics, open observations and late observations for in-order rows."""
    idle_timeout = timedelta(minutes=closing.IDLE_MINUTES)
    closed = {}
    still_open = {}
    late = {}
    poll_times = {row[FETCHED_AT] for row in rows}
    for key, series_observations in group_observations_by_series(rows).items():
        times = sorted({fetched_at for fetched_at, *_ in series_observations})
        end = next(
            (
                time
                for time, next_time in itertools.pairwise(times)
                if next_time - time > idle_timeout
            ),
            times[-1],
        )
        if (
            sum(poll_time > end + idle_timeout for poll_time in poll_times)
            < closing.WATERMARK_MIN_POLLS
        ):
            still_open[key] = series_observations
            continue
        estimates = [
            estimate
            for fetched_at, estimate, _ in series_observations
            if fetched_at <= end
        ]
        closed[key] = (
            len(estimates),
            (max(estimates) - min(estimates)) / timedelta(minutes=1),
            end + idle_timeout,
        )
        if end < times[-1]:
            late[key] = {
                observation
                for observation in series_observations
                if observation[0] > end
            }
    return closed, still_open, late


def test_finished_series_is_written_once_evicted_from_state_and_unchanged_by_late_data(
    warehouse, tmp_path
):
    harness = StreamHarness(closing.stream_finished_series, warehouse, tmp_path)
    initial_rows = [
        make_snapshot(at("12:00"), at("12:20")),
        make_snapshot(at("12:04"), at("12:22")),
    ]
    polls_after_timeout = make_empty_snapshots("12:35", "12:36", "12:37", "12:38")
    harness.deliver(
        [
            *initial_rows,
            make_snapshot(at("12:34"), at("13:00"), trip_id="B"),
            *polls_after_timeout,
        ]
    ).run()
    assert warehouse.read(closing.FINISHED_SERIES).isEmpty()

    out_of_order = make_snapshot(at("12:02"), at("12:25"))
    harness.deliver(
        [
            out_of_order,
            initial_rows[0],
            make_snapshot(at("12:39"), at("13:01"), trip_id="B"),
        ]
    ).run_with_stops(writes=3)
    harness.deliver([make_snapshot(at("12:06"), at("12:50"))]).run()

    columns = (
        "trip_id",
        "update_count",
        "drift_minutes",
        "monotonicity_violation_count",
        "late_sightings",
    )
    assert closing.build_finished_series_report(warehouse).select(
        *columns
    ).collect() == [("A", 3, 5, 1, 1)]
    assert (
        warehouse.read(closing.OPEN_SIGHTINGS).select("trip_id").collect()
        == [("B",)] * 2
    )


def test_future_dated_rows_do_not_close_active_series(warehouse, tmp_path):
    harness = StreamHarness(closing.stream_finished_series, warehouse, tmp_path)
    other_stop_rows = make_empty_snapshots(
        *(f"06:0{minute}" for minute in range(9)),
        day=9,
        source_stop_id="S2",
        stop_id="S2:1",
    )
    same_trip_row = make_snapshot(
        at("06:00", 9), at("12:21"), scheduleddeparture=at("12:20")
    )
    harness.deliver(
        [make_snapshot(at("12:00"), at("12:20")), same_trip_row, *other_stop_rows]
    ).run()
    assert warehouse.read(closing.FINISHED_SERIES).isEmpty()

    harness.deliver(
        [
            make_snapshot(at("12:02"), at("12:29")),
            *make_empty_snapshots("13:00", "13:02", "13:04", "13:06"),
        ]
    ).run()
    report_df = closing.build_finished_series_report(warehouse)
    assert report_df.select(
        "update_count", "drift_minutes", "late_sightings"
    ).collect() == [(2, 9, 1)]


@pytest.mark.parametrize("deliveries", [2, 5, 20])
def test_observations_are_closed_open_or_quarantined_regardless_of_batching(
    warehouse, tmp_path, deliveries
):
    rng, rows = Random(5), []
    for trip in range(30):
        fetched_at = at("08:00") + timedelta(minutes=10 * trip)
        for gap in rng.choices([0, 2, 2, 2, 2, 30, 32], k=rng.randint(1, 6)):
            fetched_at += timedelta(minutes=gap)
            rows.append(
                make_snapshot(
                    fetched_at, at(f"15:{rng.randint(10, 19)}"), trip_id=str(trip)
                )
            )
    rows.sort(key=lambda row: row[FETCHED_AT])
    harness = StreamHarness(closing.stream_finished_series, warehouse, tmp_path)
    for batch_index in range(deliveries):
        harness.deliver(
            rows[
                batch_index
                * len(rows)
                // deliveries : (batch_index + 1)
                * len(rows)
                // deliveries
            ]
        )
    harness.run(files_per_batch=1)

    closed = {
        tuple(map(row.get, DATED_SERIES_KEY)): (
            row["update_count"],
            row["drift_minutes"],
            row["closed_at"],
        )
        for row in records(warehouse.read(closing.FINISHED_SERIES))
    }
    observation_dfs = map(
        warehouse.read, (closing.OPEN_SIGHTINGS, closing.LATE_SIGHTINGS)
    )
    open_and_late = [
        group_observations_by_series(records(df)) for df in observation_dfs
    ]
    assert closed and all(open_and_late)
    assert (closed, *open_and_late) == compute_expected_series_state(rows)


def test_replayed_series_are_closed_without_data_loss_or_not_yet_expired(
    spark, small_folder
):
    closed_df = streams.stream_close_finished_series(spark, small_folder)
    expected_df = spark.createDataFrame(
        run_sql(small_folder, load_sql_definition("dated_drift_metrics"))
    )
    columns = expected_df.drop("monotonicity_violation_count").columns
    complete_df = closed_df.filter("late_sightings = 0 AND update_count >= 2").select(
        *columns
    )
    assert complete_df.count() > 0.8 * expected_df.count()
    assert complete_df.exceptAll(expected_df.select(*columns)).isEmpty()

    rows = pq.read_table(f"{small_folder}/{RAW}.parquet").to_pylist()
    closed_by_key = {
        tuple(map(row.get, DATED_SERIES_KEY)): row for row in records(closed_df)
    }
    for key, series_observations in group_observations_by_series(rows).items():
        if row := closed_by_key.get(key):
            assert (
                row["update_count"]
                <= len(series_observations)
                <= row["update_count"] + row["late_sightings"]
            )
        else:
            source_stop_id = next(
                row["source_stop_id"]
                for row in rows
                if (row["stop_id"], row["trip_id"]) == key[:2]
            )
            expires_at = max(series_observations)[0] + timedelta(
                minutes=closing.IDLE_MINUTES
            )
            polls_after_timeout = {
                row[FETCHED_AT]
                for row in rows
                if row["source_stop_id"] == source_stop_id
                and row[FETCHED_AT] > expires_at
            }
            assert len(polls_after_timeout) < closing.WATERMARK_MIN_POLLS


def test_streaming_ingestion_recovers_from_failure_between_writes_and_is_idempotent(
    warehouse, tmp_path
):
    def ingest_and_count():
        landing = LandingFolder(str(tmp_path / "landing"))
        config = StreamConfig(str(tmp_path / "checkpoint"))
        stream_ingest(landing, warehouse, config).awaitTermination()
        return warehouse.read(RAW).count(), warehouse.read(AUDIT).count()

    assert ingest_and_count() == (0, 0)
    envelope_without_timestamp = make_envelope(
        at("12:00"), [make_departure(at("12:20"))], fetch_timestamp=None
    )
    # The malformed file is synthetic test data.
    write_landing_files(
        tmp_path / "landing",
        {"day/timeless_S1:1.json": envelope_without_timestamp, "day/broken.json": "{"},
    )
    with stop_before_write(1):
        ingest_and_count()
    assert ingest_and_count() == ingest_and_count() == (1, 2)

    write_landing_files(
        tmp_path / "landing", {"resent/timeless.json": envelope_without_timestamp}
    )
    assert ingest_and_count() == (2, 3)
    assert warehouse.read(AUDIT).select("run_id").distinct().count() == 2
