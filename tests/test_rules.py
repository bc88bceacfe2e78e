"""Rule boundaries, float semantics, coercion and chart time labels on hand-built records."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import chart_time_label
from fleetpulse.operators.decode import decoded
from fleetpulse.schema import WIRE_SCHEMA

QUIET = {
    "id": "car-1", "drugged": False, "drivingOnMarkers": False,
    "rapidSteeringWheelMovement": False, "forwardCollisionWarning": False,
    "engineWarning": False, "breaksWarning": False, "lightingSystemFailure": False,
    "infotainmentVolume": 30, "oxygenLevel": 21, "temperatureInside": 20,
    "travelTimeTotal": 60, "fuelLevel": 50, "oilLevel": 50, "estimatedRange": 400,
}

CASES = [
    ({}, set()),
    ({"drugged": True}, {"H1"}),
    ({"drivingOnMarkers": True, "rapidSteeringWheelMovement": True, "travelTimeTotal": 200}, set()),
    ({"drivingOnMarkers": True, "rapidSteeringWheelMovement": True, "travelTimeTotal": 200.5}, {"H2"}),
    ({"drivingOnMarkers": True, "travelTimeTotal": 300}, set()),
    ({"forwardCollisionWarning": True, "infotainmentVolume": 80}, set()),
    ({"forwardCollisionWarning": True, "infotainmentVolume": 80.5}, {"H3"}),
    ({"temperatureInside": 25, "oxygenLevel": 20}, set()),
    ({"temperatureInside": 25.5}, {"H4", "R4"}),
    ({"oxygenLevel": 19.5}, {"H4"}),
    ({"engineWarning": True}, {"R1"}),
    ({"breaksWarning": True}, {"R1"}),
    ({"lightingSystemFailure": True}, {"R1"}),
    ({"estimatedRange": 100, "fuelLevel": 20, "oilLevel": 20, "temperatureInside": 15}, set()),
    ({"estimatedRange": 99.5}, {"R2"}),
    ({"fuelLevel": 19.5}, {"R2"}),
    ({"oilLevel": 19.5}, {"R3"}),
    ({"oilLevel": 10, "temperatureInside": 14.5}, {"R3", "R4"}),
    ({"temperatureInside": 25.0000001}, set()),
    ({"temperatureInside": "NaN"}, set()),
    ({"drugged": "TRUE", "oilLevel": "5"}, {"H1", "R3"}),
    ({"drugged": 1, "engineWarning": "yes"}, set()),
]


def _wire(spark, payloads):
    rows = [
        (None, json.dumps({**QUIET, **p}).encode(), "car", 0, i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, WIRE_SCHEMA)


def test_nan_bare_and_quoted_and_overflow(spark):
    # Made-up payloads with the non-numeric literals a lenient producer writes.
    texts = [
        b'{"id":"a","oilLevel":NaN}',
        b'{"id":"b","oilLevel":"NaN"}',
        b'{"id":"c","oilLevel":1e40}',
        b'{"id":"d","oilLevel":"abc"}',
        b'{"id":"e","oilLevel":{"v":1}}',
        b'{"id":"f","oilLevel":true}',
    ]
    wire = spark.createDataFrame(
        [(None, t, "car", 0, i, None, 0) for i, t in enumerate(texts)], WIRE_SCHEMA
    )
    got = {r["id"]: r["oilLevel"] for r in decoded(wire, ["oilLevel"]).collect()}
    assert got["a"] != got["a"] and got["b"] != got["b"]
    assert got["c"] == float("inf")
    assert got["d"] is None and got["e"] is None and got["f"] is None


def test_scalar_checks_tell_objects_from_text(spark):
    # Made-up payloads: an id that is an object, and ids that only look like JSON.
    texts = [b'{"id":{"x":1}}', b'{"id":"{x"}', b'{"id":"[1]","geoChip":[true]}', b'{"id":7,"id":8}']
    wire = spark.createDataFrame(
        [(None, t, "car", 0, i, None, 0) for i, t in enumerate(texts)], WIRE_SCHEMA
    )
    got = {r["offset"]: (r["id"], r["geoChip"]) for r in decoded(wire, ["geoChip"]).collect()}
    assert 0 not in got
    assert got[1] == ("{x", None)
    assert got[2] == ("[1]", None)
    assert got[3] == ("8", None)


@pytest.mark.parametrize(
    "ms,label",
    [
        (0, "1970-01-01 00:00:00.00"),
        (5, "1970-01-01 00:00:00.05"),
        (50, "1970-01-01 00:00:00.50"),
        (123, "1970-01-01 00:00:00.123"),
        (1232133, "1970-01-01 00:20:32.133"),
        (-1, "1969-12-31 23:59:59.999"),
    ],
)
def test_chart_time_labels(spark, ms, label):
    (row,) = spark.range(1).select(chart_time_label(F.lit(ms).cast("long")).alias("l")).collect()
    assert row["l"] == label


def test_times_stay_utc_in_any_session_zone(spark):
    from fleetpulse.functions.timefmt import hour_bucket, utc_day, utc_hour

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (row,) = spark.range(1).select(
            chart_time_label(F.lit(1232133).cast("long")).alias("label"),
            hour_bucket(F.timestamp_millis(F.lit(1232133))).alias("bucket"),
            utc_day(F.timestamp_millis(F.lit(1232133))).cast("string").alias("day"),
            F.unix_millis(utc_hour(F.timestamp_millis(F.lit(1232133)))).alias("hour_ms"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["label"] == "1970-01-01 00:20:32.133"
    assert row["bucket"] == "1970-01-01--00"
    assert row["day"] == "1970-01-01"
    assert row["hour_ms"] == 0
