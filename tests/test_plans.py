"""Tests that physical plans scale to large, skewed tables."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from arrival_stability.operators import series
from arrival_stability.queries import (
    feed,
    ingestion,
    marts,
    models,
    monitoring,
    reports,
    trust,
)
from arrival_stability.queries.inputs import read_raw_table
from arrival_stability.tables import RAW
from tests.builders import at, make_df, make_snapshot, write_tables
from tests.comparison import assert_matches_definition, physical_plan

LAZY_QUERIES = (
    ingestion.boarding_point_context,
    feed.route_color_coverage,
    feed.stop_groups_discover,
    marts.int_departure_eta_updates,
    marts.dated_drift_metrics,
    marts.route_name_trust_scores,
    models.shift_training_set,
    monitoring.vanished_departures,
    reports.trip_lifecycles,
    trust.route_hour_trust,
)


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, small_folder, query
):
    plan = physical_plan(query(spark, small_folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|SinglePartition", plan
    )


def test_drift_metrics_push_down_filters_and_read_raw_json_once_without_shuffling_it(
    spark, small_folder
):
    plan = physical_plan(
        series.drift_metrics(read_raw_table(spark, small_folder)), "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    sample_exchanges = [exchange for exchange in exchanges if "slice_hash" in exchange]
    assert (len(exchanges) - len(sample_exchanges), len(sample_exchanges)) == (3, 1)
    assert not any("raw_departure_json" in exchange for exchange in exchanges)
    assert sorted(map(int, re.findall(r"Scan parquet.*\nOutput \[(\d+)", plan))) == [
        7,
        27,
    ]
    assert len(re.findall(r"PushedFilters: .*IsNotNull\(trip_id\)", plan)) == 2


def test_series_drift_uses_one_shuffle_and_no_sort(spark, small_folder):
    plan = physical_plan(
        series.compute_series_drift(read_raw_table(spark, small_folder))
    )
    assert (plan.count("Exchange"), plan.count("Sort")) == (1, 0)


def test_json_is_parsed_once_when_rows_are_filtered(spark, small_folder):
    filtered_df = ingestion.boarding_point_context(spark, small_folder).where(
        "stop_id IS NOT NULL AND is_station"
    )
    assert physical_plan(filtered_df).count("parseJson") == 1


def test_long_series_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    poll_times = [at("00:00", 1) + timedelta(minutes=2 * i) for i in range(6_000)]
    slices = series.aggregate_metric_slices(
        series.sightings(
            make_df(session, RAW, [make_snapshot(time, time) for time in poll_times])
        )
    )
    rows_per_partition = (
        slices.groupBy(F.spark_partition_id()).agg(F.sum("update_count")).collect()
    )
    assert max(row_count for _, row_count in rows_per_partition) < len(poll_times) / 4


SLICED_QUERIES = (
    marts.departure_drift_metrics,
    marts.drift_metrics_compact,
    marts.dated_drift_metrics,
    marts.int_departure_eta_updates,
)
# Each scenario concentrates one series in a single hour. It maps row `n` to
# (fetch time offset, ETA offset, run ID), with offsets in seconds.
SKEW_SCENARIOS = {
    "many polls": lambda n: (n // 3 * 0.5, n * 7919 % 601, 0),
    "one poll": lambda n: (0, n * 7919 % 20_011, 0),
    "many runs": lambda n: (60 * (n % 100 == 0), 30 * (n % 50 == 0), n),
}


@pytest.mark.parametrize("crowd", SKEW_SCENARIOS)
def test_skewed_hour_is_distributed_across_partitions_without_changing_results(
    spark, tmp_path, crowd
):
    rows = [
        make_snapshot(
            at("12:00") + timedelta(seconds=fetch_offset),
            at("13:00") + timedelta(seconds=eta_offset),
            run_id=str(run_id),
        )
        for fetch_offset, eta_offset, run_id in map(
            SKEW_SCENARIOS[crowd], range(12_000)
        )
    ]
    adjacent_hour_rows = [
        make_snapshot(at(fetch_time), at("13:03")) for fetch_time in ("11:59", "13:00")
    ]
    folder = write_tables(tmp_path, {RAW: rows + rows[:100] + adjacent_hour_rows})
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    slices = series.aggregate_metric_slices(
        series.sightings(read_raw_table(session, folder))
    )
    updates = (
        marts.int_departure_eta_updates(session, folder)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    rows_per_partition = dict(
        slices.groupBy(F.spark_partition_id()).agg(F.sum("update_count")).collect()
    )
    assert (
        max(*rows_per_partition.values(), updates.task.value_counts().max())
        < len(rows) / 4
    )
    for query in SLICED_QUERIES:
        assert_matches_definition(query(session, folder), query.__name__, folder)
