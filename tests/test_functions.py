"""Edge case tests for the column functions."""

import json
import math
import random
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perkmill.functions import geo, jsontext, money, text, times
from perkmill.session import changed_settings
from tests.support import create_df, collect_tuples


def evaluate_column(spark, column, schema, rows):
    """Evaluate the column expression for each row and return the values in input order."""
    indexed_rows = [
        (i, *row) if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    df = create_df(spark, f"n int, {schema}", indexed_rows)
    return [value for _, value in collect_tuples(df.select("n", column))]


def test_percent_of_rounds_half_away_from_zero(spark):
    rows = [("10.10", 5), ("-10.10", 5), ("99999999999999999.99", 50), (None, 5)]
    actual = evaluate_column(
        spark, money.percent_of("a", "p"), "a decimal(19,2), p decimal(9,2)", rows
    )
    assert actual == [
        Decimal("0.51"),
        Decimal("-0.51"),
        Decimal("50000000000000000.00"),
        None,
    ]


def test_to_cents_handles_nulls_and_max_amount(spark):
    rows = ["-0.01", None, "99999999999999999.99"]
    assert evaluate_column(spark, money.to_cents("a"), "a decimal(19,2)", rows) == [
        -1,
        None,
        10**19 - 1,
    ]


def test_parse_integer_accepts_only_digits_with_optional_sign(spark):
    rows = ["7", "-7", "+07", "4.5", "4.0", " 7", "7\n", "", "ten", "99999999999", None]
    assert evaluate_column(spark, text.parse_integer("t"), "t string", rows) == [
        7,
        -7,
        7,
        *[None] * 8,
    ]


def test_full_name_is_null_when_any_part_is_null(spark):
    rows = [("Doe", "Jo", ""), ("Doe", "Jo", None)]
    names = evaluate_column(
        spark, text.full_name("a", "b", "c"), "a string, b string, c string", rows
    )
    assert names == ["Doe Jo ", None]


def test_deterministic_uuid_depends_only_on_keys(spark):
    ids = evaluate_column(
        spark,
        text.deterministic_uuid("a", "b"),
        "a int, b int",
        [(1, 23), (1, 23), (12, 3)],
    )
    assert ids[0] == ids[1] != ids[2]
    assert str(uuid.UUID(ids[0])) == ids[0]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_functions_are_independent_of_session_time_zone(spark, zone):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 123456)
    inputs = ["2025-03-09T02:30:00.123456Z", "2025-03-09 02:30:00.123456"]
    inputs += ["2025-03-09T07:30:00.123456+05:00", "0000-00-00 00:00:00", "2025", None]
    with changed_settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed = evaluate_column(spark, times.parse_instant("t"), "t string", inputs)
        ntz_df = create_df(spark, "clock timestamp_ntz", [(dst_gap_time,)])
        instant_df = ntz_df.withColumn("instant", times.ntz_to_instant("clock"))
        round_trip = collect_tuples(
            instant_df.select(
                "instant", times.instant_to_ntz("instant"), times.month_key("clock")
            )
        )
    assert parsed == [dst_gap_time] * 3 + [None] * 3
    assert round_trip == [(dst_gap_time, dst_gap_time, "2025-03")]


def test_parse_date_returns_null_for_invalid_or_malformed_dates(spark):
    rows = [
        "2024-02-29",
        "2025-02-29",
        "2025-9-1",
        "2025-09-01 ",
        "0000-00-00",
        "",
        None,
    ]
    assert evaluate_column(spark, times.parse_date("t"), "t string", rows) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def is_valid(document):
    try:
        json.loads(document)
    except ValueError:
        return False
    return True


def test_strict_parsing_accepts_only_valid_json(spark):
    # Most of these documents are intentionally malformed.
    documents = [
        '{"a":1}',
        " [1] ",
        "5",
        '"x"',
        "null",
        "",
        " ",
        "{'a':1}",
        '{"a":1} x',
        '{"a":1}}',
    ]
    documents += [
        '{"a":1,}',
        '{"a":',
        '{"a":01}',
        "1,2",
        '{"a":{"b":1,},"c":2}',
        "[1]]",
        "nul",
    ]

    df = create_df(spark, "n int, t string", enumerate(documents))
    parsed_df = jsontext.with_strict_json(df, "parsed", F.col("t"), "string")
    assert collect_tuples(parsed_df, "n", "parsed IS NOT NULL") == list(
        enumerate(map(is_valid, documents))
    )


@pytest.mark.parametrize(
    ("dtype", "value"),
    [
        ("string", '"x"'),
        ("array<string>", '[{"uuid":"b"}]'),
        ("struct<MCC: string>", '{"MCC":"5411"}'),
        ("struct<data: array<string>>", '{"data":[{"uuid":"b"}]}'),
    ],
)
def test_strict_parsing_rejects_trailing_content(spark, dtype, value):
    rng = random.Random(0)
    fragments = [
        *"]}[{,: 1",
        "null",
        "]}",
        ",null]}",
        '],"items":[',
        '],"damage":null}',
        f",{value}",
    ]
    documents = [
        value + "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(5000)
    ]
    df = create_df(spark, "n int, t string", enumerate(documents))
    parsed_df = jsontext.with_strict_json(df, "parsed", F.col("t"), dtype)
    assert collect_tuples(parsed_df, "n", "parsed IS NOT NULL") == list(
        enumerate(map(is_valid, documents))
    )


def test_json_values_are_strings_or_explicit_nulls(spark):
    json_col = jsontext.json_of_strings({"amount": "a", "left": "b"})
    [actual] = evaluate_column(
        spark, json_col, "a decimal(19,2), b int", [("1.5", None)]
    )
    assert json.loads(actual) == {"amount": "1.50", "left": None}


def geohash_by_bisection(lat, lng, length):
    bounds, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for i in range(5 * length):
        midpoint = sum(bounds[i % 2]) / 2
        in_upper_half = (lng, lat)[i % 2] >= midpoint
        bounds[i % 2][not in_upper_half] = midpoint
        bits += str(int(in_upper_half))
    return "".join(
        geo.GEOHASH_ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, len(bits), 5)
    )


@pytest.mark.parametrize("length", [1, 4, 11])
def test_geohash_matches_bisection_at_and_near_cell_boundaries(spark, length):
    rng = random.Random(length)
    on_boundary = [
        (rng.randint(-511, 511) * 90 / 512, rng.randint(-511, 511) * 180 / 512)
        for _ in range(200)
    ]
    on_boundary += [(0.0, 0.0), (90.0, 180.0)]
    below_boundary = [
        (math.nextafter(lat, -99), math.nextafter(lng, -999))
        for lat, lng in on_boundary
    ]
    points = [(57.64911, 10.40744), (-90.0, -180.0), *on_boundary, *below_boundary]
    actual = evaluate_column(
        spark, geo.geohash("lat", "lng", length), "lat double, lng double", points
    )
    assert actual == [geohash_by_bisection(*point, length) for point in points]
    assert actual[0] == "u4pruydqqvj"[:length]


def test_geohash_is_null_for_invalid_coordinates(spark):
    points = [(None, 1.0), (90.1, 0.0), (0.0, -999.0), (math.nan, 0.0), (math.inf, 0.0)]
    assert (
        evaluate_column(
            spark, geo.geohash("lat", "lng", 4), "lat double, lng double", points
        )
        == [None] * 5
    )
