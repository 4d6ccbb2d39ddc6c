"""Small test tables with many edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from arrival_stability import tables
from arrival_stability.operators.departures import FIELD_ALIASES
from arrival_stability.queries import inputs
from tests.builders import at

# The last two names sort differently by code point than by UTF-16 code unit.
NAMES = (None, "", "Mill Lane", "mill lane ", "Écluse", "ｚ", "🚌")
POLLED_STOPS = ("HUB", "S1", "s1", "7")
STOPS = ("HUB:1", "S1:1", "S1:2", "s1:1", "7", "", None)
ROUTES = (
    ("R1", "1N YELLOW"),
    ("R1", "1n yellow "),
    ("R2", "2 Green Hopper"),
    ("R2", "2 GREEN"),
    ("R3", "100% écluse"),
    (None, "No Id"),
    (None, "1N YELLOW"),
    ("R4", None),
    ("R4", ""),
    (None, None),
)
MALFORMED_BODIES = (
    "",
    " \n",
    "<html>Bad gateway</html>",
    '{"result": [',
    "[{}]",
    "null",
    '{"result": []} x',
    "{}{}",
)

_POLL_GAPS = (0.5, 120, 120, 120, 300, 300.000001, 1800, 3600, 3600.5)
_SHIFTS = (0, 0, 0.25, -0.25, 10, 90, 120, 121, 180, -180, 300, 301, 600, -3000)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    poll_times = _make_poll_times(rng)
    raw_rows = _make_raw_rows(rng, poll_times)
    return {
        tables.RAW: raw_rows,
        inputs.LEGACY_RAW: rng.choices(raw_rows, k=40),
        tables.AUDIT: [_make_audit_row(rng, poll_times) for _ in range(150)],
        tables.ROUTE_COLORS: _make_color_rows(),
        inputs.RAW_COMMITS: _add_row_numbers(
            "commit_id",
            [
                {"run_id": f"run-of-{time.day}", "stored_at": time + timedelta(hours=2)}
                for time in poll_times
            ],
        ),
        inputs.SNAPSHOT_FILES: _make_landed_files(rng, poll_times),
        inputs.DEPARTURE_RESPONSES: _random_response_rows(
            rng, poll_times[::5], lambda: _random_response(rng, poll_times[0])
        ),
        inputs.STOP_DETAILS: _random_response_rows(
            rng,
            poll_times[3:36],
            lambda: _random_result_envelope(rng, _random_stop_description(rng)),
        ),
        inputs.STOP_LISTS: _random_response_rows(
            rng, poll_times, lambda: _random_stop_list(rng)
        ),
        inputs.ROUTE_GROUPS: _random_response_rows(
            rng, poll_times, lambda: {"result": [], "Result": _random_route_groups(rng)}
        ),
        inputs.COLOR_FILES: _add_row_numbers(
            "version_no", [{"content": text} for text in _make_color_files()]
        ),
        inputs.NAME_OVERRIDES: _add_row_numbers(
            "entry_no",
            [
                {"stop_id": stop_id, "stop_name": name}
                for stop_id, name in (
                    ("HUB", "Old"),
                    ("\tHUB ", " Hub\t"),
                    ("HUB", " "),
                    ("", "None"),
                    ("unknown", "?"),
                )
            ],
        ),
        inputs.CONFIGURED_STOPS: _add_row_numbers(
            "entry_no", [{"stop_id": s} for s in ("HUB", " HUB\t", " ", "hub", "X:1")]
        ),
    }


def _make_poll_times(rng: Random) -> list[datetime]:
    """Return poll timestamps around midnight on dates that are one, two and more than seven days apart."""
    times = []
    for day in (1, 2, 8, 9, 17):
        time = at("22:58", day)
        for _ in range(12):
            times.append(time)
            time += timedelta(seconds=rng.choice(_POLL_GAPS))
    return times


def _make_raw_rows(rng: Random, poll_times: list[datetime]) -> list[dict]:
    def make_row(
        stop_id: str | None,
        trip_id: str | None,
        route: tuple,
        fetched_at: datetime,
        scheduled_at: datetime,
    ) -> dict:
        return {
            **{name: rng.choice(NAMES) for name in tables.STOP_ATTRIBUTES},
            **dict.fromkeys(
                ["stop_latitude", "stop_longitude"],
                rng.choice([None, 0.0, -1.5, 40.25]),
            ),
            **dict.fromkeys(
                ["is_station", "isrealtime"], rng.choice([None, True, False])
            ),
            "run_id": f"run-of-{rng.choice([fetched_at.day] * 9 + [20])}",
            "ingestion_timestamp": fetched_at,
            "ingestion_date": fetched_at.date(),
            "source_stop_id": (stop_id or "S1").partition(":")[0],
            "stop_id": stop_id,
            "trip_id": trip_id,
            "route_id": route[0],
            "route_short_name": route[1],
            "scheduleddeparture": rng.choice(
                [scheduled_at] * 12 + [None, scheduled_at + timedelta(minutes=1)]
            ),
            "estimateddeparture": rng.choice(
                [None, *(scheduled_at + timedelta(seconds=shift) for shift in _SHIFTS)]
            ),
            "minutestilldeparture": rng.choice(
                [0.0, 3.0, 12.5, 40.0, 41.0, None, float("nan"), float("inf")]
            ),
            "raw_departure_json": rng.choice(
                [
                    None,
                    "{}",
                    "[1]",
                    "{",
                    '{"a": 1, "A": ""}',
                    '{"a": null, "b": [], "c": {"a": 1}, "d": true, "": "x"}',
                ]
            ),
        }

    rows = [
        make_row("HUB:1", "UNASSIGNED", ROUTES[0], time, time)
        for time in rng.choices(poll_times, k=300)
    ]
    for _ in range(150):
        start = rng.randrange(len(poll_times))
        series_key = (
            rng.choice(STOPS),
            rng.choice([None, "", *"ABCD"]),
            rng.choice(ROUTES),
        )
        scheduled_at = poll_times[start].replace(microsecond=0) + timedelta(
            minutes=rng.choice([-9, 10, 25, 70])
        )
        rows += [
            make_row(*series_key, time, scheduled_at)
            for time in rng.choices(poll_times[start : start + 4], k=rng.randint(1, 7))
        ]
    return (
        rows
        + rng.choices(rows, k=90)
        + [{**row, "run_id": "again"} for row in rng.choices(rows, k=60)]
    )


def _make_audit_row(rng: Random, poll_times: list[datetime]) -> dict:
    time = rng.choice(poll_times[10::5])
    return {
        "run_id": rng.choice([f"run-of-{time.day}", f"audit-only-{time.day}"]),
        "ingestion_timestamp": time,
        "ingestion_date": time.date(),
        "source_stop_id": rng.choice([*POLLED_STOPS, "SILENT"]),
        "status": rng.choice(
            ["success", "success", "success", "failed", "Success", "timeout"]
        ),
        "rows_extracted": rng.choice([0, 1, 2, 30]),
        "error_message": rng.choice([None, None, "", "two\nlines"]),
    }


def _make_color_rows() -> list[dict]:
    rows = [
        ("1N YELLOW", "Yellow", "ffee00", None),
        ("1N YELLOW", "Yellow", "ffee00", "ffffff"),
        ("1N YELLOW", "Yellow", "ffee00", "ffffff"),
        ("1N YELLOW", None, None, None),
        ("2 GREEN", "Green", None, "000000"),
        ("2 GREEN", "GREEN", "00aa00", "000000"),
        ("2 green hopper", "Green Hopper", "00cc00", "111111"),
        ("Unused", "ÉCLUSE", "0000ff", "ffffff"),
        ("Unused", "N_ I%", "123456", "ffffff"),
        ("Unused", "d", "654321", "ffffff"),
        ("Unused", "", "999999", None),
    ]
    return [
        dict(zip(tables.ROUTE_COLORS_SCHEMA.names, row, strict=True)) for row in rows
    ]


def _make_color_files() -> list[str]:
    valid_entries = [
        *_make_color_rows(),
        {"route_short_name": "", "unknown": 1},
        {"route_short_name": 5},
    ]
    missing_name_files = [
        '[{"route_short_name": null}]',
        '[{"route_short_name": "A"}, 7]',
    ]
    return [
        "[]",
        json.dumps(valid_entries, indent=2),
        *missing_name_files,
        *MALFORMED_BODIES,
    ]


def _make_landed_files(rng: Random, poll_times: list[datetime]) -> list[dict]:
    contents = [*MALFORMED_BODIES, "{}"]
    for fetched_at in rng.choices(
        [at("23:00", 1) - timedelta(days=1), *poll_times], k=160
    ):
        header = {
            "fetch_timestamp": _random_time_value(rng, fetched_at),
            "stop_id": rng.choice([*POLLED_STOPS, 7, "", None, True]),
            "stop_name": rng.choice(NAMES),
            "stop_metadata": rng.choice(
                [
                    {},
                    None,
                    "text",
                    _random_metadata(rng),
                    _random_metadata(rng),
                    _random_metadata(rng),
                ]
            ),
        }
        contents.append(
            json.dumps(
                {**header, "api_response": _random_response(rng, fetched_at)},
                indent=rng.choice([None, 1]),
            )
        )
    path_templates = ["day/{}.json"] * 12 + [
        "{}.json",
        "backup/day/{}.json",
        "day/{}.json.tmp",
        "day/{}.JSON",
    ]
    return [
        {
            "file_path": rng.choice(path_templates).format(index),
            "modified_at": rng.choice(poll_times),
            "content": content,
        }
        for index, content in enumerate(contents + rng.choices(contents, k=20))
    ]


def _random_time_value(rng: Random, time: datetime):
    if rng.random() < 0.03:
        return rng.choice(
            [
                "soon",
                "12:05:00",
                "1741000000",
                "2025-02-30T10:00:00Z",
                True,
                [1],
                1.7e12,
            ]
        )
    naive_time = time.replace(tzinfo=None)
    variants = [
        time.isoformat(),
        f"\t{naive_time.isoformat()}Z ",
        naive_time.isoformat(" "),
    ]
    variants += [time.timestamp(), int(time.timestamp())]
    return rng.choice(
        [
            *variants,
            *variants,
            f"{(naive_time - timedelta(hours=5)).isoformat()}-05:00",
            " ",
            "",
            None,
        ]
    )


def _random_number_value(rng: Random):
    if rng.random() < 0.03:
        return rng.choice(["n/a", " ", False, "NaN", {}])
    return rng.choice([0, 12, 40.25, "-88.5", " 7 ", "", None])


def _random_metadata(rng: Random) -> dict:
    def random_stop_fields() -> dict:
        code_field = {
            rng.choice(["stop_code", "stopCode"]): rng.choice(["K1", 12, "", None])
        }
        return {
            "name": rng.choice(NAMES),
            "latitude": _random_number_value(rng),
            "longitude": _random_number_value(rng),
            **code_field,
        }

    boarding_points = [
        {
            **random_stop_fields(),
            "id": rng.choice([*STOPS, 7]),
            rng.choice(["sub_name", "subName"]): rng.choice(NAMES),
        }
        for _ in range(6)
    ]
    return {
        **random_stop_fields(),
        **{
            name: rng.choice(NAMES)
            for name in ("stop_group_id", "id", "stop_group_name", "city")
        },
        **{
            name: rng.choice([True, False, " Y", "no", 1, 0, "", None])
            for name in ("is_station", "isStation")
        },
        "boarding_points": rng.choice([[], None, "text", [None, *boarding_points[:3]]]),
        "boardingPoints": boarding_points[3:],
    }


def _random_departure(rng: Random, fetched_at: datetime) -> dict:
    scheduled_at = fetched_at + timedelta(minutes=10)
    route_id, route_name = rng.choice(ROUTES[:3])
    value_factories = {
        "stop_id": lambda: rng.choice([*STOPS, "HUB:1", 7, ["HUB:1"]]),
        "stop_name": lambda: rng.choice(NAMES),
        "trip_id": lambda: rng.choice(
            ["UNASSIGNED", "UNASSIGNED", "A", "B", 0, False, ""]
        ),
        "route_id": lambda: route_id,
        "route_short_name": lambda: route_name,
        "scheduleddeparture": lambda: _random_time_value(rng, scheduled_at),
        "estimateddeparture": lambda: _random_time_value(
            rng, scheduled_at + timedelta(seconds=rng.choice(_SHIFTS))
        ),
        "recordedtime": lambda: _random_time_value(rng, fetched_at),
        "minutestilldeparture": lambda: _random_number_value(rng),
        "isrealtime": lambda: rng.choice(
            [True, False, "YES\t", "maybe", 1, 0, "", None, []]
        ),
    }
    departure = {
        "stop": rng.choice(
            [
                {},
                None,
                "text",
                {"id": "S1:2", "stop_name": ""},
                {"stop_id": 7, "name": "Own"},
            ]
        )
    }
    for field, paths in FIELD_ALIASES.items():
        for path in rng.sample(paths, rng.choice([0, 1, 1, 1, 1, 2, 2, 2])):
            parent, _, key = path.rpartition(".")
            (departure.setdefault(parent, {}) if parent else departure)[key] = (
                value_factories[field]()
            )
    return departure


def _random_response(rng: Random, fetched_at: datetime) -> dict:
    departures = [_random_departure(rng, fetched_at) for _ in range(rng.randint(0, 5))]
    if rng.random() < 0.12:
        departures = rng.choice(
            [
                None,
                "",
                {},
                0,
                False,
                "closed",
                {"error": "x"},
                [*departures, None],
                ["text", 3],
            ]
        )
    envelope = rng.choice(
        [
            {"departures": departures, "result": "ignored"},
            {"departures": None, "result": departures},
            {"result": {"departures": departures}},
            {"Result": departures},
            {"data": {"departures": departures}},
        ]
    )
    return {
        **envelope,
        "time": _random_time_value(rng, fetched_at),
        "stop": rng.choice([None, [], {"id": "HUB:1", "name": "Shared"}]),
    }


def _random_stop_description(rng: Random) -> dict:
    def random_stop_fields() -> dict:
        return {
            **{
                key: rng.choice([*NAMES, 5])
                for key in ("name", "subName", "stopCode", "url", "city")
            },
            **{
                key: rng.choice([True, False, None, "true", 1])
                for key in ("isStation", "isAccessible")
            },
            "id": rng.choice([*STOPS, 7]),
            "location": rng.choice(
                [None, [], {"latitude": 40, "longitude": -88.5}, {"latitude": "40.5"}]
            ),
        }

    boarding_points = [
        random_stop_fields(),
        "text",
        None,
        *(random_stop_fields() for _ in range(5)),
    ]
    return {
        **random_stop_fields(),
        "boardingPoints": rng.choice([None, [], "text", *[boarding_points] * 4]),
    }


def _random_result_envelope(rng: Random, payload: dict) -> dict:
    primary_result = rng.choice([payload, payload, None, {}, [], "", 0, [payload]])
    return {"result": primary_result, "Result": rng.choice([payload, {}])}


def _random_stop_list(rng: Random) -> dict:
    def random_items() -> list:
        ids = [
            *STOPS,
            0,
            12,
            True,
            ":1",
            *(f"G{index}:1" for index in range(rng.choice([2, 900]))),
        ]
        stops = [{"stop_id": rng.choice(ids), "id": rng.choice(ids)} for _ in ids[:400]]
        return [rng.choice([None, "text", *[item] * 8]) for item in stops]

    def random_container():
        items_by_key = {f"k{-index}": item for index, item in enumerate(random_items())}
        return rng.choice([random_items(), items_by_key, [], {}, None, '{"a": 1}'])

    return {
        key: random_container()
        for key in rng.sample(
            ["result", "results", "routes", "stops", "data", "Result"], 2
        )
    }


def _random_route_groups(rng: Random) -> list:
    routes = [
        {"gtfsRoutes": ["1N YELLOW", None, "", "1N YELLOW"]},
        {"gtfsRoutes": None},
        "text",
        {"gtfsRoutes": "2"},
    ]
    return [
        {
            **{
                key: rng.choice(NAMES)
                for key in ("routeGroupName", "color", "textColor")
            },
            "routes": group_routes,
        }
        for group_routes in (routes, None, {}, routes, routes)
    ] + [None, "text"]


def _random_response_rows(
    rng: Random, times: list[datetime], make_payload
) -> list[dict]:
    responses = []
    for _ in range(60):
        status = rng.choice([200] * 8 + [503, None])
        body = (
            json.dumps(make_payload())
            if rng.random() < 0.85
            else rng.choice(MALFORMED_BODIES)
        )
        response = {
            "stop_id": rng.choice(POLLED_STOPS),
            "fetched_at": rng.choice(times),
            "http_status": status,
        }
        responses.append({**response, "body": body if status else None})
    return _add_row_numbers("response_id", responses)


def _add_row_numbers(column: str, rows: list[dict]) -> list[dict]:
    return [{column: row_number, **row} for row_number, row in enumerate(rows, start=1)]
