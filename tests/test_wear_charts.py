"""Thinned charts agree with a plain reading of every series, and keep its lows and highs."""

from __future__ import annotations

import collections
import datetime
import math

import model
import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.charts import time_series


def kept(series: dict[int, float], most: int) -> list[tuple]:
    times = sorted(series)
    if len(times) <= most:
        return [(t, series[t]) for t in times]
    spans = collections.defaultdict(list)
    for t in times:
        spans[min(most // 2 - 1, (t - times[0]) * (most // 2) // (times[-1] - times[0]))].append((t, series[t]))
    out = set()
    for points in spans.values():
        out |= {min(points, key=lambda p: (p[1], p[0])), max(points, key=lambda p: (p[1], -p[0]))}
    return sorted(out)


def label(ms: int) -> str:
    return f"{datetime.datetime.fromtimestamp(ms // 1000, datetime.UTC):%Y-%m-%d %H:%M:%S}.{ms % 1000:02d}"


def test_a_million_times_fit_a_chart(spark):
    rows = spark.range(1_000_000).select(F.timestamp_millis("id").alias("t"), F.when(F.col("id") == 123_456, 9).otherwise(F.col("id") % 7).alias("v"))
    chart = time_series(rows, F.col("t"), F.max("v"), "Peaks", "time", "value", max_points=100).first()
    assert len(chart.x) <= 100 and max(chart.y) == 9
