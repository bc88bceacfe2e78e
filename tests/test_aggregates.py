"""Aggregate reports recomputed record by record in plain Python from the model's decoding,
on the generated tables and on the odd-rows tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

import model
from model import read_rows
from fleetpulse.plans import archive, charts, regional, reports

UTC = dt.timezone.utc


def _utc(ts):
    return ts if ts.tzinfo is None else ts.astimezone(UTC).replace(tzinfo=None)


def _num(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.6g}")
    return v


def _rows_bag(rows):
    return collections.Counter(tuple(_num(x) for x in r) for r in rows)


def _finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def _mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


class Records:
    """Every car_feed row with its model decoding."""

    def __init__(self, tables_dir):
        self.rows = []
        for r in read_rows(f"{tables_dir}/car_feed.parquet"):
            status, f = model.decode(r["value"])
            self.rows.append((r, status, f, _utc(r["timestamp"])))

    def ok(self):
        return [(r, f, t) for r, s, f, t in self.rows if s == "ok"]

    def alerts(self):
        return [(r, f, t, model.alerts(f)) for r, f, t in self.ok() if model.valid(f, model.ALERT_INPUTS)]

    def recos(self):
        return [(r, f, t, model.recommendations(f)) for r, f, t in self.ok() if model.valid(f, model.RECO_INPUTS)]

    def extract(self):
        return [(r, f, t) for r, f, t in self.ok() if model.valid(f, model.EXTRACT_EU)]


@pytest.fixture(scope="module", params=["sf01", "odd"])
def case(request):
    tables = request.getfixturevalue(request.param)
    return tables, Records(tables)


def test_alert_counts_by_vehicle_day(spark, case):
    tables, recs = case
    want = collections.defaultdict(lambda: [0] * 6)
    for _, f, t, a in recs.alerts():
        acc = want[(f["id"], t.date())]
        acc[0] += 1
        for i, k in enumerate(["druggedWarning", "sleepyWarning", "aggressiveWarning", "airWarning"]):
            acc[i + 1] += a[k]
        acc[5] += any(a.values())
    got = {(r[0], r[1]): list(r[2:]) for r in reports.alert_counts_by_vehicle_day(spark, tables).collect()}
    assert got == dict(want)


def test_alert_rate_by_model(spark, case):
    tables, recs = case
    groups = collections.defaultdict(list)
    for _, f, _, a in recs.alerts():
        groups[f["model"]].append(a)
    want = {
        m: (len(v), *[sum(a[k] for a in v) / len(v) for k in ["druggedWarning", "sleepyWarning", "aggressiveWarning", "airWarning"]])
        for m, v in groups.items()
    }
    got = {r[0]: tuple(r[1:]) for r in reports.alert_rate_by_model(spark, tables).collect()}
    assert {k: tuple(map(_num, v)) for k, v in got.items()} == {k: tuple(map(_num, v)) for k, v in want.items()}


def test_recommendation_counts_by_vehicle(spark, case):
    tables, recs = case
    want = collections.defaultdict(lambda: [0] * 5)
    for _, f, _, c in recs.recos():
        acc = want[f["id"]]
        acc[0] += 1
        acc[1] += c["partsWarning"]
        acc[2] += c["estimatedRange"]
        acc[3] += c["lowOil"]
        acc[4] += c["temperature"]
    got = {r[0]: list(r[1:]) for r in reports.recommendation_counts_by_vehicle(spark, tables).collect()}
    assert got == dict(want)


def test_fleet_health_and_counts_by_model(spark, case):
    tables, recs = case
    groups = collections.defaultdict(list)
    for _, f, _ in recs.extract():
        groups[f["model"]].append(f)
    want = {}
    for m, fs in groups.items():
        means = [_mean(f[h] for f in fs if _finite(f[h])) for h in model.HEALTH]
        want[m] = (len(fs), len({f["id"] for f in fs}), *means)
    got = {r[0]: tuple(r[1:]) for r in reports.fleet_health_by_model(spark, tables).collect()}
    assert {k: tuple(map(_num, v)) for k, v in got.items()} == {k: tuple(map(_num, v)) for k, v in want.items()}
    counts = {r[0]: (r[1], r[2]) for r in reports.count_by_model(spark, tables).collect()}
    assert counts == {m: v[:2] for m, v in want.items()}


def test_parts_warning_share_by_model(spark, case):
    tables, recs = case
    groups = collections.defaultdict(list)
    for _, f, _, c in recs.recos():
        groups[(f["model"], f["fuel"])].append((f["id"], c["partsWarning"]))
    want = {
        k: (len(v), sum(p for _, p in v) / len(v), len({i for i, _ in v}))
        for k, v in groups.items()
    }
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.parts_warning_share_by_model(spark, tables).collect()}
    assert {k: tuple(map(_num, v)) for k, v in got.items()} == {k: tuple(map(_num, v)) for k, v in want.items()}


def test_position_grid_and_hotspots(spark, case):
    tables, recs = case
    cells = collections.defaultdict(list)
    for _, f, _ in recs.extract():
        if _finite(f["lat"]) and _finite(f["lon"]):
            cells[(math.floor(f["lat"]), math.floor(f["lon"]))].append(f["id"])
    want = {k: (len(v), len(set(v))) for k, v in cells.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in reports.position_grid_density(spark, tables).collect()}
    assert got == want
    hot = collections.defaultdict(lambda: [0] * 5)
    for _, f, _, a in recs.alerts():
        if _finite(f["lat"]) and _finite(f["lon"]):
            acc = hot[(math.floor(f["lat"]), math.floor(f["lon"]))]
            acc[0] += 1
            for i, k in enumerate(["druggedWarning", "sleepyWarning", "aggressiveWarning", "airWarning"]):
                acc[i + 1] += a[k]
    got = {(r[0], r[1]): list(r[2:]) for r in reports.alert_hotspots(spark, tables).collect()}
    assert got == dict(hot)


def test_hourly_fleet_rollup(spark, case):
    tables, recs = case
    want = collections.defaultdict(lambda: [0, 0, set(), 0, 0])
    for r, s, f, t in recs.rows:
        acc = want[t.replace(minute=0, second=0, microsecond=0)]
        acc[0] += 1
        if s == "ok":
            acc[1] += 1
            acc[2].add(f["id"])
            if model.valid(f, model.ALERT_INPUTS) and any(model.alerts(f).values()):
                acc[3] += 1
            if model.valid(f, model.RECO_INPUTS) and any(model.recommendations(f).values()):
                acc[4] += 1
    want = {k: (v[0], v[1], len(v[2]), v[3], v[4]) for k, v in want.items()}
    got = {r[0]: tuple(r[1:]) for r in reports.hourly_fleet_rollup(spark, tables).collect()}
    assert got == want


def test_data_quality_and_rejects(spark, case):
    tables, recs = case
    want = collections.defaultdict(lambda: [0] * 5)
    for _, f, _ in recs.ok():
        acc = want[f["id"]]
        bad = [not model.valid(f, model.EXTRACT_EU), not model.valid(f, model.ALERT_INPUTS), not model.valid(f, model.RECO_INPUTS)]
        acc[0] += 1
        for i, b in enumerate(bad):
            acc[i + 1] += b
        acc[4] += any(bad)
    got = {r[0]: list(r[1:]) for r in reports.data_quality_by_vehicle(spark, tables).collect()}
    assert got == dict(want)
    statuses = collections.Counter(s for _, s, _, _ in recs.rows)
    expected = {
        "null_value": statuses["null_value"],
        "not_object": statuses["not_object"],
        "no_id": statuses["no_id"],
        "extract_incomplete": sum(v[1] for v in want.values()),
        "alerts_incomplete": sum(v[2] for v in want.values()),
        "recommendations_incomplete": sum(v[3] for v in want.values()),
    }
    got = {r[0]: r[1] for r in reports.decode_reject_report(spark, tables).collect()}
    assert got == expected


def test_rule_hit_counts(spark, case):
    tables, recs = case
    alerts = recs.alerts()
    recos = recs.recos()
    names = ["druggedWarning", "sleepyWarning", "aggressiveWarning", "airWarning"]
    want = {f"H{i + 1}": (sum(a[n] for *_, a in alerts), len(alerts)) for i, n in enumerate(names)}
    for rule, key in [("R1", "partsWarning"), ("R2", "estimatedRange"), ("R3", "lowOil"), ("R4", "temperature")]:
        want[rule] = (sum(c[key] for *_, c in recos), len(recos))
    want["R3R4"] = (sum(c["lowOil"] and c["temperature"] for *_, c in recos), len(recos))
    got = {r[0]: (r[1], r[2]) for r in reports.rule_hit_counts(spark, tables).collect()}
    assert got == want


def test_key_consistency(spark, case):
    tables, recs = case
    want = {c: [0, set()] for c in ["no_key", "same", "different"]}
    for r, f, _ in recs.ok():
        if r["key"] is None:
            cls = "no_key"
        elif r["key"].decode("utf-8", errors="replace") == f["id"]:
            cls = "same"
        else:
            cls = "different"
        want[cls][0] += 1
        want[cls][1].add(f["id"])
    got = {r[0]: (r[1], r[2]) for r in reports.key_consistency_report(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_daily_vehicle_reports(spark, case):
    tables, recs = case
    distinct = {}
    for r, f, t in recs.ok():
        distinct[(r["partition"], r["offset"])] = (f, t)
    days = collections.defaultdict(list)
    for f, t in distinct.values():
        days[(f["id"], t.date())].append(t)
    want = {k: (len(v), min(v), max(v)) for k, v in days.items()}
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in reports.vehicle_activity_daily(spark, tables).collect()}
    assert got == want

    ext = {}
    for r, f, t in recs.extract():
        ext[(r["partition"], r["offset"])] = (f, t)
    groups = collections.defaultdict(list)
    for f, t in ext.values():
        groups[(f["id"], t.date())].append(f)
    want = {
        k: (len(v), _mean(f["consumptionKm"] for f in v if _finite(f["consumptionKm"])),
            _mean(f["co2Km"] for f in v if _finite(f["co2Km"])))
        for k, v in groups.items()
    }
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.daily_consumption_by_vehicle(spark, tables).collect()}
    assert {k: tuple(map(_num, v)) for k, v in got.items()} == {k: tuple(map(_num, v)) for k, v in want.items()}

    snap = collections.defaultdict(list)
    for _, f, t in recs.extract():
        snap[(f["id"], t.date())].append(f)

    def low(fs, h):
        vals = [f[h] for f in fs if not math.isnan(f[h])]
        return min(vals) if vals else None

    want = {k: (len(v), *[low(v, h) for h in model.HEALTH]) for k, v in snap.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.vehicle_daily_health_snapshot(spark, tables).collect()}
    assert {k: tuple(map(_num, v)) for k, v in got.items()} == {k: tuple(map(_num, v)) for k, v in want.items()}


def test_latest_recommendations_and_weakest(spark, case):
    tables, recs = case
    best = {}
    for r, f, t, c in recs.recos():
        k = (t, r["offset"], r["partition"])
        if f["id"] not in best or k > best[f["id"]][0]:
            best[f["id"]] = (k, c)
    got = {r["id"]: (r["ts"], r["partsWarning"] is not None, r["estimatedRange"] is not None, r["oilLevel"] is not None)
           for r in reports.latest_recommendations(spark, tables).collect()}
    want = {i: (k[0], c["partsWarning"], c["estimatedRange"], c["lowOil"] or c["temperature"]) for i, (k, c) in best.items()}
    assert got == want

    latest = {}
    for r, f, t in recs.extract():
        k = (t, r["offset"], r["partition"])
        if f["id"] not in latest or k > latest[f["id"]][0]:
            latest[f["id"]] = (k, f)
    ranked = []
    for vid, (k, f) in latest.items():
        vals = [(f[h], h) for h in model.HEALTH if _finite(f[h])]
        if vals:
            weakest = min(v for v, _ in vals)
            part = next(h for v, h in vals if v == weakest)
            ranked.append((weakest, vid, part, k[0]))
    ranked.sort(key=lambda x: (x[0], x[1]))
    want = [(i + 1, vid, w, part, ts) for i, (w, vid, part, ts) in enumerate(ranked[:20])]
    got = [tuple(r) for r in reports.weakest_vehicles_topk(spark, tables).orderBy("rank").collect()]
    assert got == want


def test_wear_trend(spark, case):
    tables, recs = case
    ext = {}
    for r, f, t in recs.extract():
        if _finite(f["engineHealth"]):
            ext[(r["partition"], r["offset"])] = (f, t, r["timestamp"])
    groups = collections.defaultdict(list)
    epoch = dt.datetime(1970, 1, 1)
    for f, t, _ in ext.values():
        groups[f["id"]].append(((t - epoch) / dt.timedelta(days=1), f["engineHealth"], t))
    want = {}
    for vid, pts in groups.items():
        ts = [p[0] for p in pts]
        if len(set(ts)) < 2:
            continue
        mt, mh = _mean(ts), _mean(p[1] for p in pts)
        slope = sum((p[0] - mt) * (p[1] - mh) for p in pts) / sum((p[0] - mt) ** 2 for p in pts)
        want[vid] = (len(pts), slope, min(p[2] for p in pts), max(p[2] for p in pts))
    got = {r[0]: tuple(r[1:]) for r in reports.wear_trend_per_vehicle(spark, tables).collect()}
    assert got.keys() == want.keys()
    for vid, (n, slope, first, last) in want.items():
        assert got[vid][0] == n and got[vid][2] == first and got[vid][3] == last
        assert math.isclose(got[vid][1], slope, rel_tol=1e-6, abs_tol=1e-9)


def test_charts(spark, case):
    tables, recs = case
    ext = recs.extract()
    by_fuel = collections.defaultdict(list)
    by_model = collections.defaultdict(list)
    for _, f, _ in ext:
        by_fuel[f["fuel"]].append(f["consumptionKm"])
        by_model[f["model"]].append(f["co2Km"])

    def mean_not_nan(vals):
        vals = [v for v in vals if not math.isnan(v)]
        return _mean(vals)

    (row,) = charts.consumption_by_fuel_chart(spark, tables).collect()
    assert row["x"] == sorted(by_fuel)
    assert [_num(v) for v in row["y"]] == [_num(mean_not_nan(by_fuel[k])) for k in sorted(by_fuel)]
    assert row["type"] == "bar" and tuple(row["layout"]) == ("Average consumption by fuel", "fuel", "consumption")
    (row,) = charts.co2_by_model_chart(spark, tables).collect()
    assert row["x"] == sorted(by_model)
    assert [_num(v) for v in row["y"]] == [_num(mean_not_nan(by_model[k])) for k in sorted(by_model)]
    (row,) = charts.fleet_totals_chart(spark, tables).collect()
    assert (row["x"], row["y"], row["type"]) == (len(ext), len({f["id"] for _, f, _ in ext}), "indicator")

    hours = collections.Counter(t.replace(minute=0, second=0, microsecond=0) for _, _, t in recs.ok())
    (row,) = charts.hourly_records_chart(spark, tables).collect()
    assert row["x"] == [h.strftime("%Y-%m-%d %H:%M:%S.00") for h in sorted(hours)]
    assert row["y"] == [hours[h] for h in sorted(hours)]

    warned = collections.Counter()
    for _, _, t, a in recs.alerts():
        warned[t.replace(minute=0, second=0, microsecond=0)] += any(a.values())
    (row,) = reports.alerts_per_hour_chart(spark, tables).collect()
    assert row["x"] == [h.strftime("%Y-%m-%d %H:%M:%S.00") for h in sorted(warned)]
    assert row["y"] == [warned[h] for h in sorted(warned)]

    (msg,) = charts.model_mix_message(spark, tables).collect()
    per_model = collections.Counter(f["model"] for _, f, _ in ext)
    assert tuple(msg["key"]) == ("eu", "model-count")
    assert msg["results"] == {"records": str(len(ext)), "vehicles": str(len({f["id"] for _, f, _ in ext}))}
    assert msg["jsonGraph"]["x"] == sorted(per_model)
    assert msg["jsonGraph"]["y"] == [per_model[m] for m in sorted(per_model)]
    latest = max(r["timestamp"] for r, _, _ in ext)
    assert msg["jsonGraph"]["timestamp"] == int(latest.timestamp() * 1000)


def test_archive_job_rows(spark, case):
    tables, recs = case
    want = collections.Counter()
    for r, s, _, t in recs.rows:
        if r["value"] is None:
            continue
        text = model.text_of(r["value"])
        obj = model.parse_object(text)
        if obj is None and text.strip() not in ("", "null"):
            continue
        key = None if r["key"] is None else r["key"].decode("utf-8", errors="replace")
        want[(r["offset"], key, obj is not None, t.strftime("%Y-%m-%d--%H"))] += 1
    got = collections.Counter(
        (r["offset"], r["key"], r["payload"] is not None, r["bucket"])
        for r in archive.telemetry_archive_job(spark, tables).collect()
    )
    assert got == want


def test_archive_replay_alerts(spark, case):
    tables, _ = case
    want = collections.Counter()
    seen = set()
    for line in read_rows(f"{tables}/raw_archive.parquet"):
        v = line["value"]
        if v in seen:
            continue
        seen.add(v)
        obj = model.parse_object(v)
        if not obj or not isinstance(obj.get("value"), dict):
            continue
        if isinstance(obj.get("timestamp"), bool) or not isinstance(obj.get("timestamp"), (int, float)):
            continue
        if not isinstance(obj.get("offset"), (int, float)) or not isinstance(obj.get("topic"), str):
            continue
        import json

        status, f = model.decode(json.dumps(obj["value"]))
        if status == "ok" and model.valid(f, model.ALERT_INPUTS):
            a = model.alerts(f)
            want[(obj["offset"], f["id"], *[a[k] for k in ["druggedWarning", "sleepyWarning", "aggressiveWarning", "airWarning"]])] += 1
    got = collections.Counter(
        (r["offset"], r["id"], *[r[k] is not None for k in ["druggedWarning", "sleepyWarning", "aggressiveWarning", "airWarning"]])
        for r in archive.archive_replay_alerts(spark, tables).collect()
    )
    assert got == want


def test_regional_reports(spark, case):
    tables, _ = case
    rows = read_rows(f"{tables}/region_extracts.parquet")
    quality = collections.defaultdict(lambda: [0, 0, 0, set(), 0])
    decoded = {}
    for r in rows:
        acc = quality[r["topic"]]
        acc[0] += 1
        acc[3].add((r["partition"], r["offset"]))
        if r["value"] is None:
            acc[1] += 1
            continue
        status, f = model.decode(r["value"])
        if status != "ok":
            acc[2] += 1
            continue
        obj = model.parse_object(model.text_of(r["value"]))
        if obj.get("lat") is None or obj.get("lon") is None:
            acc[4] += 1
        decoded[(r["topic"], r["partition"], r["offset"])] = (r["topic"].split(".")[0], f, _utc(r["timestamp"]))
    want = {k: (v[0], v[1], v[2], v[0] - len(v[3]), v[4]) for k, v in quality.items()}
    got = {r[0]: tuple(r[1:]) for r in regional.regional_feed_quality(spark, tables).collect()}
    assert got == want

    per_region = collections.defaultdict(list)
    for region, f, _ in decoded.values():
        per_region[region].append(f)

    def mean_ok(vals):
        vals = [v for v in vals if v is not None and not math.isnan(v)]
        return _mean(vals)

    want = {}
    for region, fs in per_region.items():
        healths = [f[h] for f in fs for h in model.HEALTH if f[h] is not None and not math.isnan(f[h])]
        geo = [f["geoChip"] for f in fs if f["geoChip"] is not None]
        want[region] = (
            len(fs), len({f["id"] for f in fs}),
            mean_ok(f["consumptionKm"] for f in fs), mean_ok(f["co2Km"] for f in fs),
            min(healths) if healths else None,
            sum(geo) / len(geo) if geo else None,
        )
    got = {r[0]: tuple(r[1:]) for r in regional.regional_emissions_summary(spark, tables).collect()}
    assert {k: tuple(map(_num, v)) for k, v in got.items()} == {k: tuple(map(_num, v)) for k, v in want.items()}

    fuels = collections.defaultdict(lambda: collections.defaultdict(set))
    for region, f, _ in decoded.values():
        if f["fuel"] is not None:
            fuels[region][f["fuel"]].add(f["id"])
    got = {r["region"]: (r["x"], r["y"]) for r in charts.regional_fuel_mix_chart(spark, tables).collect()}
    want = {reg: (sorted(m), [len(m[k]) for k in sorted(m)]) for reg, m in fuels.items()}
    assert got == want


def test_warning_rate_trend_by_model(spark, case):
    tables, recs = case
    groups = collections.defaultdict(list)
    for _, f, t, a in recs.alerts():
        monday = t.date() - dt.timedelta(days=t.weekday())
        groups[(f["model"], monday)].append(a)
    names = ["druggedWarning", "sleepyWarning", "aggressiveWarning", "airWarning"]
    want = {k: (len(v), *[sum(a[n] for a in v) / len(v) for n in names]) for k, v in groups.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.warning_rate_trend_by_model(spark, tables).collect()}
    assert {k: tuple(map(_num, v)) for k, v in got.items()} == {k: tuple(map(_num, v)) for k, v in want.items()}


def test_health_quantiles_within_rank_bound(spark, case):
    tables, recs = case
    groups = collections.defaultdict(lambda: {"engineHealth": [], "batteryHealth": []})
    for _, f, _ in recs.extract():
        for h in ("engineHealth", "batteryHealth"):
            if _finite(f[h]):
                groups[f["model"]][h].append(f[h])
    rows = {r["model"]: r for r in reports.approx_health_quantiles_by_model(spark, tables).collect()}
    assert rows.keys() == groups.keys()
    for m, values in groups.items():
        assert rows[m]["values"] == len(values["engineHealth"])
        for h, prefix in (("engineHealth", "engine"), ("batteryHealth", "battery")):
            vals = sorted(values[h])
            n = len(vals)
            for q in (10, 50):
                got = rows[m][f"{prefix}_p{q}"]
                if n == 0:
                    assert got is None
                    continue
                ranks = [i for i, v in enumerate(vals) if v == got]
                assert ranks, (m, h, q)
                target = q / 100 * n
                assert min(abs(i - target) for i in ranks) <= max(0.01 * n, 1), (m, h, q)


def test_health_anomaly_scores(spark, case):
    tables, recs = case
    latest = {}
    for r, f, t in recs.extract():
        k = (t, r["offset"], r["partition"])
        if f["id"] not in latest or k > latest[f["id"]][0]:
            latest[f["id"]] = (k, f)
    by_model = collections.defaultdict(list)
    for _, f in latest.values():
        by_model[f["model"]].append(f)
    stats = {}
    for m, fs in by_model.items():
        for h in model.HEALTH:
            vals = [f[h] for f in fs if _finite(f[h])]
            mean = _mean(vals)
            sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)) if vals else None
            stats[(m, h)] = (mean, sd)
    rows = {r["id"]: r for r in reports.health_anomaly_scores(spark, tables).collect()}
    assert rows.keys() == latest.keys()
    for vid, (_, f) in latest.items():
        zs = []
        for h in model.HEALTH:
            mean, sd = stats[(f["model"], h)]
            z = (f[h] - mean) / sd if _finite(f[h]) and sd else None
            got = rows[vid][f"z_{h}"]
            assert (got is None and z is None) or math.isclose(got, z, rel_tol=1e-6, abs_tol=1e-9)
            if z is not None:
                zs.append(z)
        score = math.sqrt(sum(z * z for z in zs) / len(zs)) if zs else None
        got = rows[vid]["anomaly_score"]
        assert (got is None and score is None) or math.isclose(got, score, rel_tol=1e-6, abs_tol=1e-9)
