"""Parsing position messages and the geofence, on hand-written payloads."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mallflow.operators.positions import Geofence, filter_geofence, parse_positions
from mallflow.operators.profiles import join_profiles
from mallflow.plans.tracker import encode_readings
from mallflow.schemas import MESSAGE_SCHEMA, READING_SCHEMA

KEY = "2024-01-01T00:00:07.179Z"


def messages(spark, values, key=KEY):
    rows = [
        (None if key is None else key.encode(), None if v is None else v.encode(), "person_info", 0, i, dt.datetime(2026, 3, 2), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Made-up payloads for the test: (payload, kept in the fence with a profile of id '1')
PAYLOADS = [
    ("1,100,100", True),  # centre
    ("1,1,100", True),
    ("1,199,100", True),
    ("1,159,180", True),  # just inside
    ("1,0,100", False),  # on the circle
    ("1,160,180", False),
    ("1,0,0", False),
    ("1,100.5,99.5", True),
    ("1,1e2,100", True),
    ("1, 100 ,100", True),
    ("1,100,100,9", True),  # extra field ignored
    ("1,100", False),
    ("1,100,", False),
    ("", False),
    (None, False),
    ("1,abc,100", False),
    ("1,NaN,100", False),
    ("1,Infinity,100", False),
    ("1,1e999,100", False),
    ("1,١٠٠,100", False),  # Arabic-Indic digits are not ASCII numbers
    ("01,100,100", False),  # ids compare as raw text
    ('"1",100,100', False),
    (" 1,100,100", False),
    ("0,100,100", False),  # no such profile
    ("1;100;100", False),
]


def test_payload_cases(spark):
    msgs = messages(spark, [p for p, _ in PAYLOADS])
    profile = spark.createDataFrame([("1", "Male", "29", "28", "82")], "customerId string, gender string, age string, income string, spendingScore string")
    kept = join_profiles(filter_geofence(parse_positions(msgs)), profile).select("xCoordinate", "yCoordinate").collect()
    expected = sum(1 for _, k in PAYLOADS if k)
    assert len(kept) == expected


def test_parse_fields(spark):
    got = parse_positions(messages(spark, ["26,120,80,M03", "26,120", "7,120,", "", None])).collect()
    assert [tuple(r) for r in got] == [
        ("26", "120", "80", KEY),
        ("26", "120", None, KEY),
        ("7", "120", "", KEY),
        ("", None, None, KEY),
        (None, None, None, KEY),
    ]


def test_parse_keeps_null_key(spark):
    got = parse_positions(messages(spark, ["1,2,3"], key=None)).first()
    assert got.clientTimestamp is None and got.customerId == "1"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 250), st.integers(-50, 250)), min_size=1, max_size=30), st.integers(1, 150), st.integers(0, 100))
def test_larger_radius_never_removes(spark_session_for_hypothesis, points, r, extra):
    spark = spark_session_for_hypothesis
    pos = parse_positions(messages(spark, [f"1,{x},{y}" for x, y in points]))
    small = filter_geofence(pos, Geofence(radius=r)).count()
    large = filter_geofence(pos, Geofence(radius=r + extra)).count()
    brute = sum(1 for x, y in points if (100 - x) ** 2 + (100 - y) ** 2 < r * r)
    assert small == brute and large >= small


@pytest.fixture(scope="module")
def spark_session_for_hypothesis(spark):
    return spark


def test_encode_then_parse_round_trip(spark):
    rows = [
        (1, 26, 120, 80, dt.datetime(2026, 3, 5, 14, 36, 9, 124999, tzinfo=dt.timezone.utc)),
        (2, None, 5, None, None),
        (3, 7, -20, 259, dt.datetime(2026, 3, 5, 0, 0, 0, tzinfo=dt.timezone.utc)),
    ]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    encoded = encode_readings(readings).collect()
    assert [tuple(r) for r in encoded] == [
        ("2026-03-05T14:36:09.124Z", "26,120,80"),
        ("", ",5,"),
        ("2026-03-05T00:00:00.000Z", "7,-20,259"),
    ]
    back = parse_positions(
        encode_readings(readings).select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    ).collect()
    assert [(r.customerId, r.xCoordinate, r.yCoordinate) for r in back] == [("26", "120", "80"), ("", "5", ""), ("7", "-20", "259")]


def test_encoding_ignores_session_time_zone(spark):
    rows = [(1, 1, 1, 1, dt.datetime(2026, 3, 5, 23, 30, tzinfo=dt.timezone.utc))]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        key = encode_readings(readings).first().key
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert key == "2026-03-05T23:30:00.000Z"


def test_duplicate_profile_repeats_rows(spark):
    msgs = messages(spark, ["1,100,100", "2,100,100"])
    profile = spark.createDataFrame(
        [("1", "Male", "29", "28", "82"), ("1", "Female", "40", "28", "82"), ("2", "Male", "29", "28", "82")],
        "customerId string, gender string, age string, income string, spendingScore string",
    )
    got = sorted((r.customerId, r.gender) for r in join_profiles(filter_geofence(parse_positions(msgs)), profile).collect())
    assert got == [("1", "Female"), ("1", "Male"), ("2", "Male")]
