"""Tests for landing folders, ingestion runs and recovery, response archiving and color files."""

from __future__ import annotations

import json
import os
from unittest import mock

import pytest

from arrival_stability.operators.departures import (
    IngestionRun,
    validate_files,
    flatten_departures,
)
from arrival_stability.operators.stops import (
    parse_stop_metadata,
    explode_stop_list_items,
)
from arrival_stability.plans import history
from arrival_stability.plans.archive import archive_responses
from arrival_stability.plans.colors import export_route_colors, load_route_colors
from arrival_stability.plans.ingest import LEDGER, ingest, read_run_rows, write_run
from arrival_stability.queries import inputs
from arrival_stability.sources.color_files import read_color_files
from arrival_stability.sources.dataset import read_table
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.streaming.ingest import stream_ingest
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import AUDIT, RAW
from tests.builders import (
    at,
    make_departure,
    make_envelope,
    make_df,
    write_landing_files,
    records,
    make_snapshot,
)
from tests.comparison import assert_same_rows
from tests.faults import list_partition_files, stop_before_write, unreadable

# The truncated and invalid files are synthetic test cases.
FILES = {
    "2025-03-08/12-00-00_S1:1.json": make_envelope(
        at("12:00"), [make_departure(at("12:20"))] * 2
    ),
    "in the root é.json": json.dumps(
        json.loads(make_envelope(at("12:02", 7), [make_departure(at("12:23"))])),
        indent=2,
    ),
    "2025-03-08/one-bad-departure.json": make_envelope(
        at("12:04"), [make_departure(at("12:21")), {"expected": "soon"}]
    ),
    "2025-03-08/cut-off.json": make_envelope(
        at("12:06"), [make_departure(at("12:21"))]
    )[:-9],
    "2025-03-08/unfinished.json.tmp": make_envelope(
        at("12:08"), [make_departure(at("12:21"))]
    ),
    "backup/2025-03-08/too-deep.json": make_envelope(
        at("12:10"), [make_departure(at("12:21"))]
    ),
}
EXPECTED_AUDIT_ROWS = [
    ("failed", 0, "Invalid estimateddeparture."),
    ("failed", 0, "The file is not one JSON object."),
    ("success", 1, None),
    ("success", 2, None),
]
STOP_DESCRIPTION = {
    "id": "S1",
    "name": "Mill",
    "city": "Oxmere",
    "boardingPoints": [{"id": "S1:1", "subName": "North"}],
}


@pytest.fixture
def landing(tmp_path) -> LandingFolder:
    write_landing_files(tmp_path / "landed files", FILES)
    return LandingFolder(str(tmp_path / "landed files"))


def read_audit_rows(warehouse) -> list:
    return sorted(
        warehouse.read(AUDIT)
        .select("status", "rows_extracted", "error_message")
        .collect()
    )


def make_response_row(
    response_id: int, fetched_at, body, status: int | None = 200
) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "stop_id": "S1",
        "fetched_at": fetched_at,
        "http_status": status,
        "body": text,
    }


def test_landing_folder_reads_whole_files_with_relative_paths(spark, landing):
    assert dict(landing.read(spark).select("file_path", "content").collect()) == FILES


@pytest.mark.parametrize("name", ["missing", "."])
def test_ingest_without_files_creates_empty_tables_with_schema(
    warehouse, tmp_path, name
):
    ingest(warehouse, LandingFolder(str(tmp_path / name)))
    assert [
        (len(table.columns), table.count())
        for table in map(warehouse.read, (RAW, AUDIT))
    ] == [(27, 0), (10, 0)]


def test_ingest_loads_each_file_once_and_isolates_invalid_files(
    warehouse, landing, tmp_path
):
    ingest(warehouse, landing, IngestionRun("first"))
    ingest(warehouse, landing, IngestionRun("second"))
    assert read_audit_rows(warehouse) == EXPECTED_AUDIT_ROWS

    write_landing_files(
        tmp_path / "landed files", {"resent/copy.json": FILES["in the root é.json"]}
    )
    ingest(warehouse, landing, IngestionRun("third"))
    assert dict(warehouse.read(RAW).groupBy("run_id").count().collect()) == {
        "first": 3,
        "third": 1,
    }


@pytest.mark.parametrize("ways", [("batch", "stream"), ("stream", "batch")])
def test_batch_and_stream_ingest_hidden_and_empty_files_exactly_once(
    warehouse, tmp_path, ways
):
    names = ["d/ok.json", "d/_u.json", "d/.dot.json", "_late/a.json"]
    files = dict.fromkeys(
        names, make_envelope(at("12:00"), [make_departure(at("12:20"))])
    ) | {"d/zero.json": ""}
    write_landing_files(tmp_path / "landing [100%]", files)
    landing = LandingFolder(str(tmp_path / "landing [100%]"))
    stream_config = StreamConfig(str(tmp_path / "checkpoint"))
    for mode in ways:
        if mode == "batch":
            ingest(warehouse, landing)
        else:
            stream_ingest(
                landing, warehouse, stream_config, files_per_batch=3
            ).awaitTermination()
        assert (
            read_audit_rows(warehouse)
            == [("failed", 0, "The file is not one JSON object.")]
            + [("success", 1, None)] * 4
        )
        assert warehouse.read(RAW).count() == 4


def test_incremental_ingest_opens_only_new_files_and_prunes_ledger_partitions(
    warehouse, tmp_path
):
    def make_daily_envelope(day):
        return make_envelope(at("12:00", day), [make_departure(at("12:20", day))])

    write_landing_files(
        tmp_path,
        {f"2025-03-0{day}/first.json": make_daily_envelope(day) for day in (1, 2, 3)},
    )
    ingest(warehouse, LandingFolder(str(tmp_path)))
    new_files = {
        "2025-03-01/late.json": make_daily_envelope(1),
        "2025-03-04/first.json": make_daily_envelope(4),
    }
    write_landing_files(tmp_path, new_files)
    os.utime(tmp_path / "2025-03-01/late.json", (0, 0))

    with unreadable(list_partition_files(warehouse, "2025-03-02")):
        with mock.patch.object(
            LandingFolder, "open", autospec=True, side_effect=LandingFolder.open
        ) as mock_open:
            run = ingest(warehouse, LandingFolder(str(tmp_path)))
        (call,) = mock_open.call_args_list
        assert sorted(row.file_path for row in call.args[1].collect()) == list(
            new_files
        )
        assert read_run_rows(warehouse, run.id).count() == 2


@pytest.mark.parametrize("packed", [False, True])
def test_missing_claimed_file_is_audited_as_failed_and_run_completes(
    spark, warehouse, tmp_path, packed
):
    content = make_envelope(at("12:00"), [make_departure(at("12:20"))])
    for name in ("stays.json", "goes.json"):
        if packed:
            rows = [{"file_path": name, "modified_at": at("12:01"), "content": content}]
            make_df(spark, inputs.SNAPSHOT_FILES, rows).write.parquet(
                str(tmp_path / "landing" / name)
            )
        else:
            write_landing_files(tmp_path / "landing", {name: content})
    landing = LandingFolder(str(tmp_path / "landing"), packed)
    with stop_before_write(1):
        ingest(warehouse, landing)
    (tmp_path / "landing" / "goes.json").rename(tmp_path / "elsewhere")

    ingest(warehouse, landing)
    assert read_audit_rows(warehouse) == [
        ("failed", 0, "The file vanished before it could be read."),
        ("success", 1, None),
    ]
    with mock.patch.object(LandingFolder, "open", side_effect=AssertionError):
        ingest(warehouse, landing)


def test_ingest_skips_files_recorded_in_unpartitioned_ledger(spark, warehouse, landing):
    ledger_df = landing.listing(spark).selectExpr(
        "file_path", "modified_at", "'old' AS run_id", "now() AS run_time"
    )
    warehouse.replace(LEDGER, ledger_df.filter("file_path NOT LIKE 'in the root%'"))
    ingest(warehouse, landing)
    assert read_audit_rows(warehouse) == [("success", 1, None)]


def test_numeric_ids_names_and_flags_preserve_source_text(spark):
    departures_json = [
        '{"trip_id": 7.0, "headsign" : 12.50, "isRealTime": 1.0, "mins": 2.50}',
        '{"trip_id": 7, "route": {"id":1E3}, "isRealTime": 1, "note": "\\"id\\": 1.0,"}',
        '{"trip": {"id": -0}, "headsign": "7.0", "is_monitored": 1e0, "stop_id": 1.10}',
    ]
    metadata = '{"isStation": 1.0, "boardingPoints": [{"id": 1.10, "name": 2.0}, {"id": 1.1, "name": "other"}]}'
    content = f'{{"stop_id": 5.0, "stop_metadata": {metadata}, "api_response": {{"departures": [{", ".join(departures_json)}]}}}}'
    files_df = make_df(
        spark, inputs.SNAPSHOT_FILES, [{"file_path": "a.json", "content": content}]
    )
    rows = (
        flatten_departures(validate_files(files_df), IngestionRun())
        .orderBy("departure_no")
        .collect()
    )

    assert [(row.trip_id, row.route_short_name, row.isrealtime) for row in rows] == [
        ("7.0", "12.50", False),
        ("7", "1E3", True),
        ("-0", "7.0", False),
    ]
    assert (
        rows[0].minutestilldeparture,
        rows[0].source_stop_id,
        rows[0].is_station,
    ) == (2.5, "5.0", False)
    assert (rows[2].stop_id, rows[2].boarding_point_name) == ("1.10", "2.0")
    assert [json.loads(row.raw_departure_json) for row in rows] == list(
        map(json.loads, departures_json)
    )


def test_boundary_fetch_timestamps_do_not_abort_ingestion(warehouse, tmp_path):
    timestamps = (
        "0001-01-01T00:00:00",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59Z",
        "9999-12-31T23:59:59-01:00",
    )
    for index, timestamp in enumerate(timestamps):
        write_landing_files(
            tmp_path,
            {
                f"{index}.json": make_envelope(
                    at("12:00"),
                    [make_departure(at("12:20"))],
                    fetch_timestamp=timestamp,
                )
            },
        )
    ingest(warehouse, LandingFolder(str(tmp_path)))
    assert (
        read_audit_rows(warehouse)
        == [("failed", 0, "Invalid fetch time.")] * 2 + [("success", 1, None)] * 2
    )
    assert warehouse.read(RAW).count() == 2


@pytest.mark.parametrize("finished_writes", [1, 2])
def test_ingest_resumes_interrupted_run(warehouse, landing, finished_writes):
    with stop_before_write(finished_writes):
        ingest(warehouse, landing, IngestionRun("stopped"))
    ingest(warehouse, landing, IngestionRun("next"))
    assert read_audit_rows(warehouse) == EXPECTED_AUDIT_ROWS
    assert warehouse.read(RAW).select("run_id").collect() == [("stopped",)] * 3


def test_partially_committed_run_appends_only_missing_rows(spark, warehouse, tmp_path):
    write_landing_files(
        tmp_path,
        dict.fromkeys(
            ["a.json", "b.json", "c.json"],
            make_envelope(at("12:00"), [make_departure(at("12:20"))]),
        ),
    )
    files_df = LandingFolder(str(tmp_path)).read(spark)
    run = IngestionRun()
    write_run(warehouse, files_df.filter("file_path = 'b.json'"), run, "landing")
    assert write_run(warehouse, files_df, run, "landing").count() == 3
    assert read_audit_rows(warehouse) == [("success", 1, None)] * 3


def test_merge_landed_files_is_idempotent(spark, warehouse, landing):
    warehouse.replace(
        RAW,
        make_df(
            spark,
            RAW,
            [
                make_snapshot(
                    at("12:02", 7), at("12:23"), scheduleddeparture=at("12:20")
                )
            ],
        ),
    )
    counts = [
        [
            row[1:]
            for row in sorted(history.merge_landed_files(warehouse, landing).collect())
        ]
        for _ in range(2)
    ]
    assert counts == [[(1, 1, 0, 1), (0, 2, 1, 1)], [(1, 1, 0, 1), (1, 2, 0, 1)]]


def test_archived_responses_are_ingested_without_duplicates(spark, warehouse, tmp_path):
    body = {"result": [make_departure(at("12:20"))]}
    response_rows = [
        make_response_row(1, at("12:00"), body),
        make_response_row(2, at("12:02:00.5"), "", 503),
        make_response_row(3, at("12:02:00.5"), body),
    ]
    responses_df = make_df(
        spark,
        inputs.DEPARTURE_RESPONSES,
        [*response_rows, make_response_row(4, at("12:04"), "<html>")],
    )
    details_df = make_df(
        spark,
        inputs.STOP_DETAILS,
        [make_response_row(1, at("12:01"), {"result": STOP_DESCRIPTION})],
    )
    landing = LandingFolder(str(tmp_path), packed=True)

    archive_responses(
        responses_df.filter("response_id = 1"), details_df, landing, warehouse
    )
    outcomes_df = archive_responses(
        responses_df, details_df, landing, warehouse
    ).outcomes
    ingest(warehouse, landing)

    assert [
        (row["attempts"], row["status"]) for row in records(outcomes_df, "fetched_at")
    ] == [
        (1, "success"),
        (2, "success"),
        (1, "failed"),
    ]
    raw_rows = records(warehouse.read(RAW), "ingestion_timestamp")
    assert [
        (row["ingestion_timestamp"], row["stop_display_name"]) for row in raw_rows
    ] == [
        (at("12:00"), None),
        (at("12:02:00.5"), "Mill (North)"),
    ]


def test_archive_keeps_envelope_of_latest_retry(spark, warehouse, tmp_path):
    landing = LandingFolder(str(tmp_path), packed=True)
    details_df = make_df(spark, inputs.STOP_DETAILS, [])
    for response_id, expected_id in ((2, 2), (3, 3), (1, 3)):
        response_rows = [
            make_response_row(
                response_id,
                at("12:00"),
                {"result": [make_departure(at("12:20"), trip=str(response_id))]},
            )
        ]
        archive = archive_responses(
            make_df(spark, inputs.DEPARTURE_RESPONSES, response_rows),
            details_df,
            landing,
            warehouse,
        )
        (envelope,), (landed_file,) = (
            archive.envelopes.collect(),
            landing.read(spark).collect(),
        )
        assert (envelope.response_id, envelope.content) == (
            expected_id,
            landed_file.content,
        )
    ingest(warehouse, landing)
    assert warehouse.read(RAW).select("trip_id").collect() == [("3",)]


def test_envelope_content_matches_response_body_and_stop_metadata(
    spark, warehouse, odd_folder, tmp_path
):
    responses_df = read_table(spark, odd_folder, inputs.DEPARTURE_RESPONSES)
    details_df = read_table(spark, odd_folder, inputs.STOP_DETAILS)
    bodies_by_id = dict(responses_df.select("response_id", "body").collect())
    landing = LandingFolder(str(tmp_path), packed=True)
    envelopes = records(
        archive_responses(responses_df, details_df, landing, warehouse).envelopes
    )
    assert any(row["boarding_points"] for row in envelopes)
    for row in envelopes:
        content = json.loads(row["content"])
        assert content["api_response"] == json.loads(bodies_by_id[row["response_id"]])
        assert content["fetch_timestamp"] == row["fetch_timestamp"].isoformat(
            timespec="microseconds"
        )
        assert (
            content["stop_name"]
            == row["stop_name"]
            == content["stop_metadata"].get("stop_group_name")
        )
        assert (
            len(content["stop_metadata"].get("boarding_points", []))
            == row["boarding_points"]
        )


def test_backfill_fills_only_nulls_using_earlier_stop_metadata(spark, warehouse):
    early_row = make_snapshot(at("12:00"), None)
    incomplete_row = make_snapshot(
        at("12:02"), None, stop_id=None, stop_group_name="Kept"
    )
    enriched_row = make_snapshot(at("12:02"), None, stop_id=None, stop_group_id="Known")
    details_df = make_df(
        spark,
        inputs.STOP_DETAILS,
        [make_response_row(1, at("12:01"), {"Result": STOP_DESCRIPTION})],
    )

    history.backfill_stop_metadata(
        make_df(spark, RAW, [early_row, incomplete_row, incomplete_row, enriched_row]),
        details_df,
        warehouse,
    )

    backfilled_row = {**incomplete_row, "stop_group_id": "S1", "stop_city": "Oxmere"}
    assert_same_rows(
        warehouse.read(history.BACKFILLED_RAW),
        make_df(spark, RAW, [early_row, backfilled_row, backfilled_row, enriched_row]),
    )


def test_stop_list_object_keeps_document_order_and_last_value_of_duplicate_key(spark):
    body = (
        '{"stops": {"z": {"id": "old"}, "a": {"id": "second"}, "z": {"id": "first"}}}'
    )
    items_df = explode_stop_list_items(
        make_df(spark, inputs.STOP_LISTS, [make_response_row(1, at("12:00"), body)])
    )
    assert [row["stop_id"] for row in records(items_df, "item_no")] == [
        "first",
        "second",
    ]


def test_numbers_in_stop_lists_and_metadata_preserve_source_text(spark):
    stop_list_json = '{"stops": {"a": {"id": 7.0}, "b": {"stop_id": 0.0, "id": 8}, "c": {"stop_id": "0.0"}}}'
    items_df = explode_stop_list_items(
        make_df(
            spark,
            inputs.STOP_LISTS,
            [make_response_row(1, at("12:00"), stop_list_json)],
        )
    )
    assert [row["stop_id"] for row in records(items_df, "item_no")] == [
        "7.0",
        "8",
        "0.0",
    ]

    stop_details_json = '{"result": {"id": 12.50, "name": "", "stopCode": 4, "url": true, "location": {"latitude": 1.50}}}'
    (row,) = parse_stop_metadata(
        make_df(
            spark,
            inputs.STOP_DETAILS,
            [make_response_row(1, at("12:00"), stop_details_json)],
        )
    ).collect()
    assert (*row.stop_metadata[:4], row.stop_metadata.latitude) == (
        "12.50",
        "",
        "4",
        None,
        1.5,
    )


def test_color_file_is_exported_only_for_valid_changed_response(
    spark, warehouse, tmp_path
):
    def export_and_load(body, status=200):
        export_route_colors(
            make_df(
                spark,
                inputs.ROUTE_GROUPS,
                [make_response_row(1, at("12:00"), body, status)],
            ),
            str(tmp_path),
        )
        versions_df = read_color_files(spark, str(tmp_path))
        return versions_df.count(), load_route_colors(warehouse, versions_df).collect()

    route_groups = {"result": [{"color": "", "routes": [{"gtfsRoutes": ["1N"]}]}]}
    first_version = (1, [("1N", "", "808285", "ffffff")])
    assert export_and_load(route_groups, 503) == (0, [])
    assert (
        export_and_load(route_groups)
        == export_and_load("<html>")
        == export_and_load(route_groups)
        == first_version
    )
    assert export_and_load({"result": []}) == (2, [])


def test_invalid_color_file_is_logged_and_leaves_table_unchanged(
    spark, warehouse, tmp_path, caplog
):
    write_landing_files(
        tmp_path,
        {
            "good.json": '[\n {"route_short_name": "1N"}\n]',
            "bad.json": '[{"route_short_name": "2S"}, {}]',
        },
    )
    for name in ("good.json", "bad.json"):
        colors_df = load_route_colors(
            warehouse, read_color_files(spark, str(tmp_path / name))
        )
        assert colors_df.collect() == [("1N", None, None, None)]
    assert sum("was ignored" in message for message in caplog.messages) == 1
