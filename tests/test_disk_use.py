"""Tests that full-history jobs keep shuffle volume and disk I/O low."""

from __future__ import annotations

import re
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from arrival_stability.operators import history, series
from arrival_stability.queries import marts
from arrival_stability.queries.inputs import (
    read_raw_table,
    create_warehouse_with_raw_copy,
)
from arrival_stability.session import create_small_df
from arrival_stability.streaming import closing
from arrival_stability.tables import RAW
from tests.builders import at, make_df, make_snapshot, write_tables
from tests.comparison import assert_matches_definition, physical_plan
from tests.faults import list_partition_files


def count_shuffled_rows(executed_df) -> int:
    """Return the total shuffle records written by a DataFrame that has already been collected."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_in_subtree(executed_df._jdf.queryExecution().executedPlan())


def make_snapshots(count: int, **columns) -> list[dict]:
    return [
        make_snapshot(at("08:00") + timedelta(seconds=10 * n), at("12:20"), **columns)
        for n in range(count)
    ]


def test_deduplication_shuffles_one_row_per_slice_not_per_snapshot(spark):
    metrics_df = series.drift_metrics(make_df(spark, RAW, make_snapshots(1_000) * 2))
    assert [row.update_count for row in metrics_df.collect()] == [1_000]
    assert 1_000 <= count_shuffled_rows(metrics_df) < 1_100


def test_stop_attributes_are_not_grouping_keys_and_only_one_snapshot_carries_them_into_sort(
    spark, tmp_path
):
    raw_df = read_raw_table(spark, write_tables(tmp_path, {RAW: make_snapshots(10)}))
    plan = physical_plan(series.drift_metrics(raw_df), "formatted")
    grouping_keys = re.findall(r"\nKeys .*", plan)
    assert grouping_keys and not any("stop_name" in keys for keys in grouping_keys)
    assert re.search(r"CASE WHEN \(place#\d+ = 0\) THEN stop_name", plan)


def test_series_takes_max_of_each_attribute_despite_nulls_and_duplicates(
    spark, tmp_path
):
    overrides = [
        {"stop_name": None},
        {"stop_name": "Écluse", "stop_latitude": -1.5, "is_station": False},
        {"stop_name": "Zoo", "stop_city": "", "is_station": True},
        {"stop_name": "", "ingestion_date": at("08:00", 7).date()},
    ]
    varied_rows = [
        snapshot | override
        for snapshot, override in zip(make_snapshots(4), overrides, strict=True)
    ]
    unnamed_rows = make_snapshots(
        2, route_id=None, route_short_name=None, stop_name=None
    )
    renamed_rows = make_snapshots(1, trip_id="B") + make_snapshots(
        1, trip_id="B", stop_name="Old Mill"
    )
    data_dir = write_tables(
        tmp_path,
        {
            RAW: (
                varied_rows
                + unnamed_rows
                + renamed_rows
                + make_snapshots(1, trip_id="seen once")
            )
            * 2
        },
    )
    metrics_df = marts.departure_drift_metrics(spark, data_dir)
    actual = metrics_df.select(
        "trip_id", "stop_name", "stop_city", "is_station", "update_count"
    ).collect()
    assert set(actual) == {
        ("A", "Écluse", "", True, 4),
        ("A", None, None, None, 2),
        ("B", "Old Mill", None, None, 2),
    }
    assert_matches_definition(metrics_df, "departure_drift_metrics", data_dir)


def test_raw_copy_is_partitioned_by_date_without_sorting(spark, tmp_path):
    rows = [
        make_snapshot(at("12:00", day), at("12:20", day)) for day in (9, 8, 9, 8, 10)
    ]
    warehouse = create_warehouse_with_raw_copy(
        spark, write_tables(tmp_path, {RAW: rows})
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    recent_executions = status_store.executionsList().takeRight(20)
    plans = [
        recent_executions.apply(index).physicalPlanDescription()
        for index in range(recent_executions.size())
    ]
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and warehouse.location in plan
    ]
    assert write_plans and not any(") Sort" in plan for plan in write_plans)
    assert warehouse.is_laid_out_by(RAW, "ingestion_date")
    assert sorted(row.ingestion_date.day for row in warehouse.read(RAW).collect()) == [
        8,
        8,
        9,
        9,
        10,
    ]


def test_replaced_tables_use_zstd_compression(spark, warehouse):
    warehouse.replace(RAW, make_df(spark, RAW, make_snapshots(10)), "ingestion_date")
    files = list_partition_files(warehouse, "2025-03-08")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_compaction_shuffles_each_row_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            RAW: make_snapshots(500)
            + make_snapshots(10)
            + make_snapshots(5, run_id="another-run")
        },
    )
    compacted_df = history.deduplicate_across_runs(read_raw_table(spark, data_dir))
    actual = sorted(
        (row.run_id, row.copies, row.runs) for row in compacted_df.collect()
    )
    assert (
        actual
        == [("another-run", 3, 2)] * 5
        + [("earlier-run", 1, 1)] * 490
        + [("earlier-run", 2, 1)] * 5
    )
    assert count_shuffled_rows(compacted_df) == 515


def test_compaction_preaggregates_heavily_duplicated_rows_before_shuffle(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        {RAW: make_snapshots(100) + make_snapshots(1, run_id="another-run") * 20_000},
    )
    compacted_df = history.deduplicate_across_runs(read_raw_table(spark, data_dir))
    assert sorted((row.copies, row.runs) for row in compacted_df.collect()) == [
        (1, 1)
    ] * 99 + [(20_001, 2)]
    assert count_shuffled_rows(compacted_df) < 200


def test_finding_finished_series_shuffles_periods_not_snapshots(spark, tmp_path):
    snapshot_after_gap = make_snapshot(at("11:16:31"), at("12:20"))
    raw_df = read_raw_table(
        spark,
        write_tables(tmp_path, {RAW: [*make_snapshots(1_000), snapshot_after_gap]}),
    )
    clocks_df = create_small_df(
        spark, [("S1", at("18:00"))], "source_stop_id string, clock timestamp"
    )
    finished_df = closing._find_finished_series(
        raw_df.withColumn("scheduled_date", F.col("ingestion_date")),
        clocks_df,
        idle_minutes=30,
    )
    assert [row.update_count for row in finished_df.collect()] == [1_000]
    assert count_shuffled_rows(finished_df) < 1_100
