"""A plain-Python model of the decoding and rules, record by record, for checking the Spark
jobs. It shares no code with the library: JSON comes from ``json.loads`` and 32-bit floats
from numpy."""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow.parquet as pq

TEXT_FIELDS = ["id", "model", "fuel"]
FLAG_FIELDS = [
    "geoChip", "drugged", "drivingOnMarkers", "rapidSteeringWheelMovement",
    "forwardCollisionWarning", "engineWarning", "breaksWarning", "lightingSystemFailure",
]
FLOAT_FIELDS = [
    "consumptionKm", "co2Km", "consumptionMile", "co2Mile", "breaksHealth", "engineHealth",
    "tireHealth", "mufflerHealth", "gearsHealth", "batteryHealth", "lat", "lon",
    "infotainmentVolume", "oxygenLevel", "temperatureInside", "travelTimeTotal", "fuelLevel",
    "oilLevel", "estimatedRange",
]
HEALTH = ["breaksHealth", "engineHealth", "tireHealth", "mufflerHealth", "gearsHealth", "batteryHealth"]
ALERT_INPUTS = [
    "drugged", "drivingOnMarkers", "rapidSteeringWheelMovement", "forwardCollisionWarning",
    "infotainmentVolume", "oxygenLevel", "temperatureInside", "travelTimeTotal",
]
RECO_INPUTS = [
    "engineWarning", "breaksWarning", "lightingSystemFailure", "fuelLevel", "oilLevel",
    "estimatedRange", "temperatureInside",
]
EXTRACT_EU = ["consumptionKm", "co2Km", "geoChip", *HEALTH, "model", "fuel", "lat", "lon"]


def to_float32(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        s = v.strip()
        try:
            v = float(s)
        except ValueError:
            return None
        if "_" in s:
            return None
    with np.errstate(over="ignore"):
        return float(np.float32(v))


def to_flag(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, str):
        return v.lower() == "true"
    return False


def to_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def text_of(value: bytes | str | None) -> str | None:
    if value is None:
        return None
    if isinstance(value, bytes):
        return value.decode("utf-8", errors="replace")
    return value


def parse_object(text: str | None):
    """The JSON object of a text, or None when it is not exactly one object."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode(value):
    """(status, fields) of a payload; fields hold typed values, None when invalid."""
    if value is None:
        return "null_value", None
    obj = parse_object(text_of(value))
    if obj is None:
        return "not_object", None
    fields = {}
    for name in TEXT_FIELDS:
        fields[name] = to_text(obj.get(name))
    for name in FLAG_FIELDS:
        fields[name] = to_flag(obj.get(name))
    for name in FLOAT_FIELDS:
        fields[name] = to_float32(obj.get(name))
    if fields["id"] is None:
        return "no_id", None
    return "ok", fields


def gt(x, bound):
    return x is not None and not math.isnan(x) and x > bound


def lt(x, bound):
    return x is not None and not math.isnan(x) and x < bound


def valid(fields, names):
    return all(fields[n] is not None for n in names)


def alerts(f):
    return {
        "druggedWarning": bool(f["drugged"]),
        "sleepyWarning": bool(f["drivingOnMarkers"] and f["rapidSteeringWheelMovement"] and gt(f["travelTimeTotal"], 200)),
        "aggressiveWarning": bool(f["forwardCollisionWarning"] and gt(f["infotainmentVolume"], 80)),
        "airWarning": gt(f["temperatureInside"], 25) or lt(f["oxygenLevel"], 20),
    }


def recommendations(f):
    temp = gt(f["temperatureInside"], 25) or lt(f["temperatureInside"], 15)
    return {
        "partsWarning": bool(f["engineWarning"] or f["breaksWarning"] or f["lightingSystemFailure"]),
        "estimatedRange": lt(f["estimatedRange"], 100) or lt(f["fuelLevel"], 20),
        "lowOil": lt(f["oilLevel"], 20),
        "temperature": temp,
    }


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()
