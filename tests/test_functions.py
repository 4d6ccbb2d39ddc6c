"""Tests for parsing the feed's JSON values and grading drift."""

from __future__ import annotations

import json as json_text

from pyspark.sql import functions as F

from arrival_stability.functions import json_values as json
from arrival_stability.functions.grades import display_grade, trust_grade
from arrival_stability.functions.text import fingerprint, strip_whitespace
from arrival_stability.operators.documents import with_parsed_document
from arrival_stability.session import create_small_df
from tests.builders import at, records

INVALID = "invalid"


def read(spark, values, parser, is_invalid=None) -> list:
    df = create_small_df(
        spark, enumerate(map(json_text.dumps, values)), "place int, text string"
    )
    variant_col = F.parse_json("text")
    invalid_col = (
        is_invalid(variant_col, parser(variant_col)) if is_invalid else F.lit(False)
    )
    results = records(
        df.select(
            "place", parser(variant_col).alias("read"), invalid_col.alias("invalid")
        ),
        "place",
    )
    return [INVALID if result["invalid"] else result["read"] for result in results]


def test_as_time_parses_epoch_seconds_and_iso_strings(spark):
    cases = [
        (1741435500, at("12:05")),
        (1741435500.25, at("12:05:00.25")),
        ("2025-03-08T12:05:00Z", at("12:05")),
        ("\t2025-03-08 12:05:00 ", at("12:05")),
        ("2025-03-08T06:05:00.000001-06:00", at("12:05:00.000001")),
        ("2025-03-08T17:35:00+0530", at("12:05")),
        ("2025-03-08T13:05+01", at("12:05")),
        ("2025-03-08T12:05:00,5", at("12:05:00.5")),
        ("20250308T120500Z", at("12:05")),
        ("2025-03-08", at("00:00")),
        *((blank, None) for blank in (None, "", " \n")),
        *(
            (text, INVALID)
            for text in ("1741435500", "20250308", "2025", "12:05:00", "soon", "now")
        ),
        *(
            (text, INVALID)
            for text in (
                "2025-02-30T10:00:00",
                "2025-03-08T25:00:00Z",
                "2025-03-08T12:05:00 EST",
            )
        ),
        *((value, INVALID) for value in (True, [], {}, 1741435500000)),
    ]
    values, expected = zip(*cases, strict=True)
    assert read(spark, values, json.as_time, json.is_invalid_time) == list(expected)


def test_as_number_parses_json_numbers_and_decimal_strings(spark):
    values = [
        0,
        -2.5,
        " 21\t",
        "+.5",
        "1e2",
        1e-9,
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "1d",
        True,
        [1],
    ]
    expected = [0.0, -2.5, 21.0, 0.5, 100.0, 1e-9, None, None, *[INVALID] * 6]
    assert read(spark, values, json.as_number, json.is_invalid_number) == expected


def test_as_flag_treats_unrecognized_values_as_false_and_missing_values_as_null(spark):
    values = [True, " Y\t", "TRUE", "t", "yes", 1, False, 0, "maybe", " ", [], None, ""]
    assert read(spark, values, json.as_flag) == [True] * 6 + [False] * 5 + [None] * 2


def test_coalesce_identifier_returns_first_non_empty_string_or_number(spark):
    values = [
        {"a": "", "b": " x "},
        {"a": 0, "b": "x"},
        {"a": True, "b": ["x"]},
        {"A": "x"},
        {"a": "{}"},
        "a",
    ]
    identifiers = read(
        spark,
        values,
        lambda value: json.coalesce_identifier(
            json.extract_field(value, key) for key in "ab"
        ),
    )
    assert identifiers == [" x ", "0", None, None, "{}", None]


def test_document_parsing_requires_single_json_value_and_keeps_last_duplicate_key(
    spark,
):
    # The malformed inputs are synthetic.
    valid_cases = {
        '{"a": 1, "a": 2}': '{"a":2}',
        ' {\n "b": [], "a": "é"}\n': '{"a":"é","b":[]}',
        "[1]": "[1]",
    }
    malformed = [
        "",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},{}]",
        "{'a': 1}",
        '{"a": 1,}',
    ]
    parsed_df = with_parsed_document(
        create_small_df(
            spark, [[text] for text in [*valid_cases, *malformed]], "text string"
        ),
        "text",
    )
    assert dict(parsed_df.select("text", F.to_json("document")).collect()) == {
        **valid_cases,
        **dict.fromkeys(malformed),
    }


def test_grades_at_boundary_values(spark):
    expected = {
        0: (100, 0, "High trust", 100, 1),
        10: (98, 1, "High trust", 98, 1),
        90: (87, 2, "High trust", 86, 2),
        120: (82, 2, "High trust", 82, 2),
        121: (82, 3, "Medium trust", 82, 3),
        300: (55, 5, "Medium trust", 55, 5),
        301: (55, 6, "Low trust", 55, 6),
        900: (10, 15, "Low trust", 10, 15),
        None: (None,) * 5,
    }
    trust_cols = list(trust_grade("p90").values())
    display_cols = list(display_grade("p90").values())
    drift_df = create_small_df(spark, zip(expected), "seconds int").selectExpr(
        "*", "seconds / 60 AS p90"
    )
    assert {
        row[0]: row[1:]
        for row in drift_df.select(
            "seconds", *trust_cols[:3], *display_cols[:2]
        ).collect()
    } == expected


def test_fingerprint_distinguishes_null_positions(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None), ("", "")]
    fingerprints_df = create_small_df(spark, pairs * 2, "a string, b string").select(
        fingerprint(["a", "b"])
    )
    assert fingerprints_df.distinct().count() == len(pairs)


def test_strip_whitespace_removes_leading_and_trailing_unicode_whitespace(spark):
    assert (
        spark.range(1).select(strip_whitespace(F.lit("\t  a \n b \r\n"))).first()[0]
        == "a \n b"
    )
