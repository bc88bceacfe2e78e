"""Streams equal batch, and a restart on the checkpoint neither loses nor repeats output."""

from __future__ import annotations

import collections
import uuid
from pathlib import Path

import model
import pytest
from pyspark.sql import functions as F
from fleetpulse.plans import archive, jobs
from fleetpulse.session import checkpoint_root
from fleetpulse.sources.topic import read_topic


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_stream_read_equals_batch_read(spark, sf01):
    work = f"{checkpoint_root(spark)}/read-{uuid.uuid4().hex}"
    q = (
        read_topic(spark, f"{sf01}/car_feed.parquet", stream=True)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/cp")
        .trigger(availableNow=True)
        .start(f"{work}/out")
    )
    q.awaitTermination()
    streamed = spark.read.parquet(f"{work}/out").collect()
    batch = jobs.read_telemetry_topic(spark, sf01).collect()
    assert _bag(streamed) == _bag(batch)


def halves(spark, tables, work):
    """The car topic in two folders, half of the offsets each; the first half is written again in the second."""
    wire = read_topic(spark, f"{tables}/car_feed.parquet")
    middle = wire.approxQuantile("offset", [0.5], 0.0)[0]
    first = wire.where(F.col("offset") <= middle)
    return [first, wire.where(F.col("offset") > middle).union(first.limit(100))]


def refusals(rows) -> dict:
    """Per log position, what each output lacks, by a plain reading of the records."""
    out = {}
    eu = ["consumptionKm", "co2Km", "geoChip", *model.HEALTH, "model", "fuel", "lat", "lon"]
    for r in rows:
        status, fields = model.decode(r["value"])
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace").strip(" \t\r\n")
        refusing = ["archive"] if status == "null_value" or (status == "not_object" and text not in ("", "null")) else []
        lacking = set()
        for name, needed in (("extract", eu), ("alerts", model.ALERT_INPUTS), ("recommendations", model.RECO_INPUTS)):
            missing = {f for f in needed if status == "ok" and fields.get(f) is None}
            lacking |= missing
            refusing += [name] if status != "ok" or missing else []
        if refusing:
            reason = "incomplete" if status == "ok" else status
            out[r["partition"], r["offset"]] = (fields["id"] if status == "ok" else None, reason, refusing, sorted(lacking), r["key"], r["value"])
    return out
