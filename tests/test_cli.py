"""End-to-end CLI tests, from feed responses to the dashboard."""

from __future__ import annotations

import pytest

from arrival_stability import tables
from arrival_stability.cli import main
from arrival_stability.queries import inputs
from arrival_stability.sources.dataset import table_path
from arrival_stability.streaming.observations import BOARD
from tests.builders import (
    at,
    make_departure,
    make_envelope,
    write_landing_files,
    records,
)


@pytest.fixture
def run(warehouse, monkeypatch):
    monkeypatch.setattr("arrival_stability.cli.build_session", lambda: warehouse.spark)
    return lambda command, *options: main(
        [command, "--namespace", warehouse.namespace, *map(str, options)]
    )


def test_pipeline_runs_from_feed_responses_to_reports(
    run, warehouse, medium_folder, tmp_path, capsys
):
    response_tables = (
        inputs.DEPARTURE_RESPONSES,
        inputs.STOP_DETAILS,
        inputs.ROUTE_GROUPS,
    )
    responses_path, details_path, groups_path = (
        table_path(medium_folder, name) for name in response_tables
    )
    landing_dir = tmp_path / "landing"
    colors_dir = tmp_path / "colors"

    assert run("verify") == 1
    assert (
        run(
            "archive",
            "--responses",
            responses_path,
            "--stop-details",
            details_path,
            "--landing",
            landing_dir,
        )
        == 0
    )
    assert (
        run("export-colors", "--responses", groups_path, "--color-folder", colors_dir)
        == 0
    )
    assert (
        run("ingest", "--landing", landing_dir, "--packed")
        == run("load-colors", "--color-files", colors_dir)
        == 0
    )
    assert (
        run("build")
        == run("verify")
        == run("review")
        == run("dashboard")
        == run("explore", "--top", 2)
        == 0
    )
    assert (
        run("verify", "--min-raw-rows", 10**9)
        == run("train", "--min-training-rows", 10**9)
        == 1
    )
    assert run("freshness", "--warn-after", 0, "--error-after", 10**9) == 0
    assert run("compact-metrics") == run("reconcile") == 0
    assert (
        run("freshness", "--at", "2000-01-01")
        == run("score", "--model", tmp_path / "no model")
        == 1
    )
    assert run("feature-stability", "--landing", landing_dir, "--packed") == 0
    assert {
        row.stability_index for row in warehouse.read("feature_stability").collect()
    } == {0}

    assert warehouse.read("exploration_top_stops").count() == 2
    assert (
        warehouse.read("dashboard_routes").count()
        == warehouse.read(tables.ROUTE_SCORES).count()
        > 0
    )
    assert "exploration_histogram" in capsys.readouterr().out


def test_streaming_and_incremental_tables_reflect_new_raw_rows(
    run, warehouse, tmp_path
):
    def ingest_poll(minute: int) -> None:
        write_landing_files(
            tmp_path / "landing",
            {
                f"{minute}.json": make_envelope(
                    at(f"12:0{minute}"), [make_departure(at(f"12:2{minute}"))]
                )
            },
        )
        assert run("ingest", "--landing", tmp_path / "landing", "--run-id", minute) == 0
        assert (
            run("follow", "--stream", "board", "--checkpoint", tmp_path / "checkpoint")
            == 0
        )

    ingest_poll(0)
    assert run("start-incremental") == 0
    ingest_poll(4)
    assert run("absorb", "--stored-run-id", 4) == 0

    (board_row,) = records(warehouse.read(BOARD))
    assert (board_row["earliest_estimate"], board_row["estimated_departure"]) == (
        at("12:20"),
        at("12:24"),
    )
    assert warehouse.read(tables.DAILY_STOPS).select("avg_drift_minutes").collect() == [
        (4,)
    ]
    assert warehouse.read(tables.ROUTE_SCORES).select("eta_trust_score").collect() == [
        (64,)
    ]
