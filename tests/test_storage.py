"""Tests for warehouse tables, date-partitioned tables, namespace leases and the shared folder."""

from __future__ import annotations

import os
import time
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from arrival_stability.plans.build import build_marts
from arrival_stability.plans.colors import load_route_colors
from arrival_stability.plans.ingest import open_audit_table, open_raw_table
from arrival_stability.queries.inputs import LEGACY_RAW
from arrival_stability.session import get_shared_folder, create_small_df
from arrival_stability.sources import day_index
from arrival_stability.sources.daily_table import DailyTable
from arrival_stability.sources.lease import NamespaceLockedError, sole_run
from arrival_stability.sources.warehouse import SchemaMismatchError, Warehouse
from arrival_stability.tables import RAW, RAW_COLUMNS
from tests.builders import at, make_df, make_snapshot
from tests.faults import Stopped, list_partition_files, unreadable

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
STORED_ROWS = [
    ("a", 1, MONDAY),
    (None, 2, MONDAY),
    ("b", 3, TUESDAY),
    ("c", 4, WEDNESDAY),
]


def rows(spark, values):
    return create_small_df(spark, values, "key string, value int, day date")


def list_data_files(warehouse: Warehouse, table_name: str) -> set[Path]:
    return set(
        Path(warehouse.location_of(table_name).removeprefix("file:")).rglob("*.parquet")
    )


@pytest.fixture
def table(spark, warehouse) -> DailyTable:
    return DailyTable.rebuild(warehouse, "facts", "day", rows(spark, STORED_ROWS))


def test_raw_table_schema_evolution_is_idempotent_and_rewrites_no_files(
    spark, warehouse
):
    warehouse.replace(
        RAW, make_df(spark, LEGACY_RAW, [make_snapshot(at("12:00"), at("12:20"))])
    )
    files_before = list_data_files(warehouse, RAW)
    for _ in range(2):
        evolved_df = open_raw_table(warehouse).read()
        assert sorted(evolved_df.columns) == sorted(RAW_COLUMNS)
        assert evolved_df.select("trip_id", "stop_city").collect() == [("A", None)]
    assert list_data_files(warehouse, RAW) == files_before


def test_evolved_schema_persists_in_new_catalog(spark, warehouse):
    legacy_rows = [
        make_snapshot(at(f"12:0{minute}"), at(f"12:2{minute}")) for minute in (0, 3)
    ]
    warehouse.replace(RAW, make_df(spark, LEGACY_RAW, legacy_rows), "ingestion_date")
    open_raw_table(warehouse)
    open_audit_table(warehouse)
    load_route_colors(warehouse, None)

    reopened = Warehouse.open(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert sorted(reopened.read(RAW).columns) == sorted(RAW_COLUMNS)
    assert build_marts(reopened, reopened).failures == ()
    assert reopened.read("eta_trust_stop_scores").select(
        "p90_drift_minutes", "stop_city"
    ).collect() == [(3, None)]


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(
    spark, warehouse, table
):
    new_df = rows(spark, [("d", 5, MONDAY)])
    for mismatched_df in (
        new_df.withColumn("extra", F.lit(1)),
        new_df.drop("value"),
        new_df.withColumn("value", F.lit(5.0)),
    ):
        with pytest.raises(SchemaMismatchError):
            warehouse.append("facts", mismatched_df)
    warehouse.append("facts", new_df.selectExpr("day", "value AS VALUE", "key"))
    assert set(table.read().collect()) == {*STORED_ROWS, ("d", 5, MONDAY)}


def test_append_does_not_commit_staging_files_from_killed_job(spark, warehouse):
    warehouse.replace("facts", rows(spark, STORED_ROWS).coalesce(1))
    (data_file,) = list_data_files(warehouse, "facts")
    orphaned_task_dir = (
        data_file.parent / "_temporary" / "0" / "task_202503080000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    (orphaned_task_dir / "part-left-over.parquet").write_bytes(data_file.read_bytes())

    warehouse.append("facts", rows(spark, [("d", 5, MONDAY)]))
    assert warehouse.read("facts").count() == len(STORED_ROWS) + 1
    assert spark.conf.get("mapreduce.job.application.attempt.id", None) is None


def test_replace_preserves_table_on_failure_and_overwrites_schema_on_success(
    spark, warehouse, table
):
    with pytest.raises(PySparkException):
        warehouse.replace("facts", spark.range(3).selectExpr("1 / id AS share"))
    assert set(table.read().collect()) == set(STORED_ROWS)
    assert warehouse.replace(
        "facts", table.read().agg(F.sum("value").alias("total"))
    ).collect() == [(10,)]


@pytest.mark.parametrize("day_column", [None, "day"])
def test_replace_is_atomic_and_writes_data_once(spark, warehouse, day_column):
    for i, value in enumerate((10, 20, 30)):
        committed_rows = [("a", value, MONDAY)]
        with mock.patch.object(
            type(rows(spark, [])), "checkpoint", side_effect=AssertionError
        ):
            warehouse.replace("facts", rows(spark, committed_rows), day_column)
        with mock.patch.object(
            Warehouse, "_note_layout", side_effect=Stopped
        ), pytest.raises(Stopped):
            warehouse.replace("facts", rows(spark, STORED_ROWS), day_column)
        reopened = Warehouse.open(
            spark, f"{warehouse.namespace}_{i}", warehouse.location
        )
        assert (
            warehouse.read("facts").collect()
            == reopened.read("facts").collect()
            == committed_rows
        )


def test_day_index_prunes_partitions_by_key_and_is_compacted(
    spark, warehouse, table, monkeypatch
):
    monkeypatch.setattr(day_index, "MAX_RUNS", 2)
    index = day_index.DayIndex.open(
        DailyTable(warehouse, "facts", "day", sort_column="key"), ["key"]
    )
    for _ in range(2):
        index.add(rows(spark, [(None, 5, WEDNESDAY)]))
    table.append(rows(spark, [(None, 5, WEDNESDAY)]), [WEDNESDAY])
    assert warehouse.read("facts_days").count() == len(STORED_ROWS) + 1

    with unreadable(list_partition_files(warehouse, str(TUESDAY))):
        for key, expected_values in ((None, [2, 5]), ("a", [1])):
            matched_df, days = index.search(
                create_small_df(spark, [(key,)], "key string"), [WEDNESDAY]
            )
            assert (sorted(row.value for row in matched_df.collect()), days) == (
                expected_values,
                {MONDAY, WEDNESDAY},
            )


def test_new_catalog_discovers_tables_in_namespace_folder(spark, warehouse, table):
    warehouse.ensure("never_filled", table.read().schema, "day")
    DailyTable(warehouse, "never_filled", "day").append(rows(spark, []), [MONDAY])
    reopened = Warehouse.open(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert set(reopened.read("facts").collect()) == set(STORED_ROWS)
    assert reopened.is_laid_out_by("facts", "day")


def test_tables_are_written_inside_location_with_special_characters(spark, tmp_path):
    folder = tmp_path / "rider's 100% data+"
    warehouse = Warehouse.open(spark, "awkward_location", str(folder))
    table = DailyTable.open(warehouse, "facts", "day", rows(spark, []).schema)
    for batch in (STORED_ROWS, [("d", 5, MONDAY)]):
        table.upsert(rows(spark, batch), ["key", "day"])
    assert table.read().count() == len(STORED_ROWS) + 1
    assert list(tmp_path.iterdir()) == [folder]


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, warehouse, table
):
    files_before = list_data_files(warehouse, "facts")
    table.upsert(rows(spark, [(None, 20, MONDAY), ("d", 5, MONDAY)]), ["key", "day"])
    assert set(table.read().collect()) == {
        *STORED_ROWS,
        (None, 20, MONDAY),
        ("d", 5, MONDAY),
    } - {(None, 2, MONDAY)}
    assert {
        path.parent.name for path in files_before ^ list_data_files(warehouse, "facts")
    } == {f"day={MONDAY}"}


def test_replace_days_clears_partitions_with_no_new_rows(spark, table):
    table.replace_days(rows(spark, [("b", 3, MONDAY)]), [MONDAY, TUESDAY])
    assert set(table.read().collect()) == {("b", 3, MONDAY), ("c", 4, WEDNESDAY)}


def test_open_recovers_partition_lost_in_interrupted_overwrite(spark, warehouse, table):
    def truncate_partition_and_fail(*_):
        spark.sql(
            f"INSERT OVERWRITE {warehouse.qualified('facts')} PARTITION (day = '{MONDAY}') SELECT '', 0 LIMIT 0"
        )
        raise Stopped

    with mock.patch.object(
        DailyTable, "_overwrite", truncate_partition_and_fail
    ), pytest.raises(Stopped):
        table.upsert(rows(spark, [("d", 5, MONDAY)]), ["key", "day"])
    assert table.read([MONDAY]).isEmpty()

    reopened = DailyTable.open(warehouse, "facts", "day", table.read().schema)
    assert set(reopened.read().collect()) == {*STORED_ROWS, ("d", 5, MONDAY)}


def test_replace_days_rejects_table_not_partitioned_by_day(spark, warehouse):
    warehouse.replace("facts", rows(spark, STORED_ROWS))
    with pytest.raises(SchemaMismatchError):
        DailyTable(warehouse, "facts", "day").replace_days(rows(spark, []), [MONDAY])


def test_lease_blocks_concurrent_runs_until_released(warehouse):
    with sole_run(warehouse, lease_seconds=2):
        time.sleep(3)
        with pytest.raises(NamespaceLockedError), sole_run(warehouse, lease_seconds=2):
            pass
    with sole_run(warehouse, lease_seconds=2):
        pass


def test_stale_lease_from_killed_run_expires(warehouse):
    stale_lease = Path(warehouse.location.removeprefix("file:"), "_leases", "killed")
    stale_lease.parent.mkdir()
    stale_lease.touch()
    os.utime(stale_lease, (0, time.time() - 3_600))
    with sole_run(warehouse):
        assert stale_lease.exists()


def test_run_with_acquire_timeout_waits_for_lease(warehouse):
    existing_lease = Path(warehouse.location.removeprefix("file:"), "_leases", "other")
    existing_lease.parent.mkdir()
    existing_lease.touch()
    with sole_run(warehouse, lease_seconds=1, patience_seconds=30):
        assert time.time() - existing_lease.stat().st_mtime > 0.9


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
