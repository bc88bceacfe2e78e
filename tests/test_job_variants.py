"""Variants of the branches, archive replays and regional messages against the plain-Python model."""

from __future__ import annotations

import collections
import datetime
import json

import model
import pytest

from fleetpulse.plans import archive, charts, jobs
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

EPOCH = datetime.datetime(1970, 1, 1)


def bag(rows) -> collections.Counter:
    """Rows with their counts; the text of a value makes NaN equal to itself."""
    return collections.Counter(tuple(map(repr, r)) for r in rows)


def number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def decodable(path: str) -> list[tuple[dict, dict]]:
    rows = [(r, *model.decode(r["value"])) for r in model.read_rows(path)]
    return [(r, fields) for r, status, fields in rows if status == "ok"]


def archived(tables: str) -> list[dict]:
    """Distinct archive lines that hold a record."""
    lines = [model.parse_object(v) or {} for v in {r["value"] for r in model.read_rows(f"{tables}/raw_archive.parquet")}]
    return [line for line in lines if number(line.get("timestamp")) and number(line.get("offset")) and isinstance(line.get("topic"), str)]


def replayed(tables: str, inputs: list[str]) -> list[tuple]:
    """Time, offset and fields of archived records that are valid for a branch."""
    out = []
    for line in archived(tables):
        if isinstance(line.get("value"), dict):
            status, fields = model.decode(json.dumps(line["value"]))
            if status == "ok" and model.valid(fields, inputs):
                out.append((EPOCH + datetime.timedelta(milliseconds=line["timestamp"]), line["offset"], fields))
    return out


@pytest.fixture(scope="module", params=["sf01", "odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_alerts_that_fired_only(spark, tables):
    want = []
    for _, f in decodable(f"{tables}/car_feed.parquet"):
        if model.valid(f, model.ALERT_INPUTS) and any(model.alerts(f).values()):
            texts = zip(model.alerts(f).values(), [DRUGGED_TEXT, SLEEPY_TEXT, AGGRESSIVE_TEXT, AIR_TEXT], strict=True)
            want.append(("car-analysis", f["id"], *(text if fired else None for fired, text in texts)))
    assert bag(jobs.driver_alerts_fired_only(spark, tables).collect()) == bag(want)


def test_recommendations_with_both_keys(spark, tables):
    want = []
    for _, f in decodable(f"{tables}/car_feed.parquet"):
        if model.valid(f, model.RECO_INPUTS):
            texts = zip(model.recommendations(f).values(), [PARTS_TEXT, LOW_RANGE_TEXT, LOW_OIL_TEXT, CABIN_TEMPERATURE_TEXT], strict=True)
            want.append(("car-analysis", f["id"], *(text if fired else None for fired, text in texts)))
    assert bag(jobs.vehicle_recommendations_both_keys(spark, tables).collect()) == bag(want)
    assert any(oil and temperature for *_, oil, temperature in want)


def test_replayed_extract(spark, tables):
    want = [(t, offset, f["id"], *(f[n] for n in model.EXTRACT_EU)) for t, offset, f in replayed(tables, model.EXTRACT_EU)]
    assert bag(archive.archive_replay_extract(spark, tables).collect()) == bag(want)


def test_replayed_recommendations(spark, tables):
    want = []
    for t, offset, f in replayed(tables, model.RECO_INPUTS):
        parts, low_range, oil, temperature = model.recommendations(f).values()
        oil_text = CABIN_TEMPERATURE_TEXT if temperature else LOW_OIL_TEXT if oil else None
        want.append((t, offset, f["id"], PARTS_TEXT if parts else None, LOW_RANGE_TEXT if low_range else None, oil_text))
    assert bag(archive.archive_replay_recommendations(spark, tables).collect()) == bag(want)


def test_archived_records_per_day(spark, tables):
    days = collections.Counter((EPOCH + datetime.timedelta(milliseconds=line["timestamp"])).date() for line in archived(tables))
    (chart,) = archive.archive_daily_records_chart(spark, tables).collect()
    assert list(zip(chart.x, chart.y, strict=True)) == [(f"{day} 00:00:00.00", n) for day, n in sorted(days.items())]
    assert (chart.type, *chart.layout) == ("line", "Archived records per day", "time", "records")


def test_regional_model_mix(spark, tables):
    records = {}
    for r, f in decodable(f"{tables}/region_extracts.parquet"):
        if f["model"] is not None:
            records[r["topic"], r["partition"], r["offset"]] = (r["topic"].split(".")[0], f["model"], f["id"], r["timestamp"].replace(tzinfo=None))
    regions = collections.defaultdict(list)
    for region, *rest in records.values():
        regions[region].append(rest)
    found = {r.key.region: r for r in charts.regional_model_mix_messages(spark, tables).collect()}
    assert found.keys() == regions.keys()
    for region, rows in regions.items():
        message, graph = found[region], found[region].jsonGraph
        assert (message.key.type, graph.type, graph.title) == ("model-count", "bar", "Vehicles by model")
        assert message.results == {"records": str(len(rows)), "vehicles": str(len({vehicle for _, vehicle, _ in rows}))}
        assert list(zip(graph.x, graph.y, strict=True)) == sorted(collections.Counter(name for name, _, _ in rows).items())
        assert graph.timestamp == (max(t for *_, t in rows) - EPOCH) // datetime.timedelta(milliseconds=1)
