"""The decoding and the three branches against the plain-Python model, on the generated
tables and on the small table of odd rows (nulls, repeats, damaged payloads)."""

from __future__ import annotations

import collections
import math

import pytest

import model
from model import read_rows
from fleetpulse.plans import jobs
from fleetpulse.schema import (
    AGGRESSIVE_TEXT,
    AIR_TEXT,
    CABIN_TEMPERATURE_TEXT,
    DRUGGED_TEXT,
    LOW_OIL_TEXT,
    LOW_RANGE_TEXT,
    PARTS_TEXT,
    SLEEPY_TEXT,
)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def _model_rows(tables_dir):
    out = []
    for r in read_rows(f"{tables_dir}/car_feed.parquet"):
        status, fields = model.decode(r["value"])
        out.append((r, status, fields))
    return out


@pytest.fixture(scope="module", params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_decode_matches_model(spark, tables):
    names = ["id", "model", "fuel", *model.FLOAT_FIELDS, *model.FLAG_FIELDS]
    got = jobs.decode_telemetry(spark, tables).select("partition", "offset", *names).collect()
    want = [
        (r["partition"], r["offset"], *[f[n] for n in names])
        for r, status, f in _model_rows(tables)
        if status == "ok"
    ]
    assert _bag(got) == _bag(want)


def test_driver_alerts_match_model(spark, tables):
    got = jobs.driver_alerts_job(spark, tables).collect()
    texts = [DRUGGED_TEXT, SLEEPY_TEXT, AGGRESSIVE_TEXT, AIR_TEXT]
    want = []
    for _, status, f in _model_rows(tables):
        if status == "ok" and model.valid(f, model.ALERT_INPUTS):
            fired = model.alerts(f)
            want.append(
                ("car-analysis", f["id"], *[t if fired[k] else None for k, t in zip(fired, texts)])
            )
    assert _bag(got) == _bag(want)


def test_recommendations_match_model(spark, tables):
    got = jobs.vehicle_recommendations_job(spark, tables).collect()
    want = []
    for _, status, f in _model_rows(tables):
        if status == "ok" and model.valid(f, model.RECO_INPUTS):
            fired = model.recommendations(f)
            oil = CABIN_TEMPERATURE_TEXT if fired["temperature"] else (LOW_OIL_TEXT if fired["lowOil"] else None)
            want.append(
                (
                    "car-analysis",
                    f["id"],
                    PARTS_TEXT if fired["partsWarning"] else None,
                    LOW_RANGE_TEXT if fired["estimatedRange"] else None,
                    oil,
                )
            )
    assert _bag(got) == _bag(want)


@pytest.mark.parametrize("region", ["eu", "na"])
def test_extract_matches_model(spark, tables, region):
    fn = jobs.global_extract_job if region == "eu" else jobs.global_extract_other_region
    got = fn(spark, tables).collect()
    inputs = model.EXTRACT_EU if region == "eu" else [
        "consumptionMile", "co2Mile", *model.EXTRACT_EU[2:]
    ]
    want = []
    for _, status, f in _model_rows(tables):
        if status == "ok" and model.valid(f, inputs):
            want.append(
                (
                    "region-filter",
                    f["id"],
                    f[inputs[0]],
                    f[inputs[1]],
                    *[f[n] for n in model.EXTRACT_EU[2:]],
                )
            )
    assert _bag(got) == _bag(want)


def test_quarantine_reasons_match_model(spark, tables):
    got = collections.Counter(r["reason"] for r in jobs.quarantine_bad_records(spark, tables).collect())
    want = collections.Counter(s for _, s, _ in _model_rows(tables) if s != "ok")
    assert got == want


def test_car_analysis_is_union_of_branches(spark, sf01):
    import json

    rows = jobs.car_analysis_job(spark, sf01).collect()
    kinds = collections.Counter(r["kind"] for r in rows)
    assert kinds["alerts"] == jobs.driver_alerts_job(spark, sf01).count()
    assert kinds["recommendations"] == jobs.vehicle_recommendations_job(spark, sf01).count()
    for r in rows[:500]:
        assert set(json.loads(r["key"])) == {"id"}
        assert isinstance(json.loads(r["value"]), dict)
