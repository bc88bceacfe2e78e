"""Backtest of limits, the maintenance table and payload drift against plain-Python computations."""

from __future__ import annotations

import collections
import datetime
import json
import math

import model
import pytest
from fleetpulse.operators.payload_drift import payload_drift

DAY = datetime.timedelta(days=1)
PARTS = dict(zip(model.HEALTH, ["brakes", "engine", "tires", "muffler", "gears", "battery"], strict=True))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def fires(f: dict, now: bool) -> dict[str, bool]:
    pick = lambda old, new: old if now else new
    warm, cold = pick(25, 24), pick(15, 16)
    return {
        "H2": bool(f["drivingOnMarkers"] and f["rapidSteeringWheelMovement"] and model.gt(f["travelTimeTotal"], pick(200, 180))),
        "H3": bool(f["forwardCollisionWarning"] and model.gt(f["infotainmentVolume"], pick(80, 85))),
        "H4": model.gt(f["temperatureInside"], warm) or model.lt(f["oxygenLevel"], pick(20, 19.5)),
        "R2": model.lt(f["estimatedRange"], pick(100, 80)) or model.lt(f["fuelLevel"], pick(20, 25)),
        "R3": model.lt(f["oilLevel"], pick(20, 25)),
        "R4": model.gt(f["temperatureInside"], warm) or model.lt(f["temperatureInside"], cold),
    }


def kind(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    return {str: "string", dict: "object", list: "array", type(None): "null"}[type(value)]


def test_payload_drift_of_odd_texts(spark):
    # Made up: escapes, a colon and a case change in names, repeated members, huge numbers, deep nesting.
    texts = [
        r'{"id": "a", "ID": 1, "a:b": NaN, "id": 7}',
        '{"id": ' + "9" * 5000 + ', "": [1], "x": {"id": null}}',
        '{"id": "\\ud800", "\\ud800": null}',
        '{"x": ' + "[" * 200_000 + "]" * 200_000 + "}",
        "[]", "", "{}", '{"id": 1} {"id": 2}', None,
    ]
    wire = spark.createDataFrame([(0, i, t.encode() if t is not None else None) for i, t in enumerate(texts)], "partition int, offset long, value binary")
    lines = spark.createDataFrame([(json.dumps({"value": 5}),), (None,)], "value string")
    found = {(r.member, r.kind): r for r in payload_drift(wire, lines).collect()}
    assert {at: r.live for at, r in found.items()} == {
        ("id", "number"): 2, ("id", "string"): 1, ("ID", "number"): 1, ("a:b", "number"): 1, ("", "array"): 1, ("x", "object"): 1, ("?", "null"): 1,
    }
    assert found["id", "number"].live_share == 2 / 4 and found["id", "number"].archived_share is None
    assert found["id", "number"].known and not found["ID", "number"].known
