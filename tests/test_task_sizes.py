"""Tests that jobs which buffer all their input rows are split into small tasks, regardless of history size."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import functions as F

from arrival_stability.operators import series, spans
from arrival_stability.queries import jobs, maintenance, streams
from arrival_stability.queries.inputs import SNAPSHOT_FILES
from arrival_stability.session import MAX_TASK_BYTES, small_tasks, temporary_setting
from arrival_stability.sources.daily_table import DailyTable
from arrival_stability.tables import RAW
from tests.builders import (
    at,
    make_departure,
    make_envelope,
    make_df,
    make_snapshot,
    write_tables,
)
from tests.comparison import assert_matches_definition, physical_plan

DAYS = range(1, 7)


def make_rows_for_day(day: int) -> list[dict]:
    """Build rows for two series (one with a null route), plus an exact duplicate and two incomplete rows."""
    polls = [(at("12:00", day), at("12:20", day)), (at("12:02", day), at("12:23", day))]
    return [
        *(make_snapshot(*poll) for poll in [*polls, polls[0]]),
        *(
            make_snapshot(*poll, route_id=None, route_short_name=None, stop_name=None)
            for poll in polls
        ),
        make_snapshot(*polls[0], trip_id=None),
        make_snapshot(at("12:04", day), None),
    ]


HISTORY_ROWS = [row for day in DAYS for row in make_rows_for_day(day)]


@pytest.fixture
def days_per_task(spark, monkeypatch) -> Iterator[list[int]]:
    """Record the maximum number of distinct ingestion dates per task for each `slice_spans` call.

    Sets `minPartitionNum` to 1 so that Spark packs files into partitions as it would for a large table,
    instead of creating one partition per core.
    """
    max_days_per_call = []

    def slice_spans_spy(observations_df, *args, **kwargs):
        day_counts_df = observations_df.groupBy(F.spark_partition_id()).agg(
            F.count_distinct("ingestion_date")
        )
        max_days_per_call.append(
            max(day_count for _, day_count in day_counts_df.collect())
        )
        return spans.slice_spans(observations_df, *args, **kwargs)

    monkeypatch.setattr(series, "slice_spans", slice_spans_spy)
    with temporary_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        yield max_days_per_call


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(spark):
    for input_bytes, expected_partitions in (
        (0, 8),
        (50 * MAX_TASK_BYTES, 50),
        (500 * MAX_TASK_BYTES, 500),
    ):
        with small_tasks(spark, input_bytes):
            plan = physical_plan(
                make_df(spark, RAW, HISTORY_ROWS).select("trip_id").distinct()
            )
        assert f", {expected_partitions}), ENSURE_REQUIREMENTS" in plan


def test_small_tasks_keeps_lower_session_limits_and_restores_config_on_failure(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), small_tasks(session, 500 * MAX_TASK_BYTES):
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(1024 * 1024)
        assert session.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        ) == str(MAX_TASK_BYTES)
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_table_size_counts_only_files_scanned_for_requested_days(spark, warehouse):
    table = DailyTable(warehouse, RAW, "ingestion_date")
    day = date(2025, 3, DAYS[0])
    warehouse.replace(
        RAW, make_df(spark, RAW, HISTORY_ROWS).coalesce(1), "ingestion_date"
    )
    assert (
        table.size([])
        == table.size([date(2020, 1, 1)])
        == 0
        < table.size([day])
        < table.size() / 4
    )
    warehouse.replace(RAW, make_df(spark, RAW, HISTORY_ROWS))
    assert table.size([day]) == table.size() > 0


def test_scheduled_refresh_reads_history_in_small_tasks(spark, tmp_path, days_per_task):
    folder = write_tables(tmp_path, {RAW: HISTORY_ROWS})
    assert_matches_definition(
        jobs.scheduled_refresh(spark, folder), "scheduled_refresh", folder
    )
    assert days_per_task == [2]


def test_drift_metrics_initial_load_and_upsert_use_small_tasks(
    spark, tmp_path, days_per_task
):
    late_envelopes = {
        f"{day}.json": make_envelope(
            at("12:01", day), [make_departure(at("12:25", day))]
        )
        for day in DAYS
    }
    files = [
        {"file_path": path, "modified_at": at("12:00"), "content": content}
        for path, content in late_envelopes.items()
    ]
    folder = write_tables(tmp_path, {RAW: HISTORY_ROWS, SNAPSHOT_FILES: files})
    assert_matches_definition(
        maintenance.upsert_drift_metrics(spark, folder), "upsert_drift_metrics", folder
    )
    assert days_per_task == [2, 2]


def test_drift_stream_reads_stored_observations_in_small_tasks(
    spark, tmp_path, days_per_task
):
    late_rows = [
        row | {"run_id": "later-run"}
        for row in HISTORY_ROWS[::2] + make_rows_for_day(DAYS.stop)
    ]
    folder = write_tables(tmp_path, {RAW: HISTORY_ROWS + late_rows})
    assert_matches_definition(
        streams.stream_drift_metrics(spark, folder), "stream_drift_metrics", folder
    )
    assert days_per_task == [2, 2]
