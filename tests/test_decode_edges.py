"""Exactly one JSON object decodes, whatever surrounds it; UTC text in other session zones."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import hour_bucket
from fleetpulse.operators.archive import archive_envelope, archive_to_wire
from fleetpulse.operators.decode import parse_telemetry

# Made up: objects with white space around them, and damaged or doubled ones.
TEXTS = {
    '{"id":"a"}': "ok", '{"id":"a"}\n': "ok", '\t{"id":\n"a"} \r\n': "ok", '{"id":"}],[{"}': "ok", '{"id":"a","temperatureInside":NaN}': "ok",
    "{}": "no_id", '{"id":"c"} {"id":"d"}': "not_object", '{"id":"e"} junk}': "not_object", '{"id":"f"}}': "not_object", "{'id':'k'}": "not_object",
    '{"id":"g"}],[{"id":"h"}': "not_object", '{"id":"g"},"x":{"id":"h"}': "not_object", '[{"id":"i"}]': "not_object", "5": "not_object", '"x"': "not_object",
    '{"id":"l"}],"x":[{"id":"m"}': "not_object", '{"id":"n"}],"_payload":[{"id":"o"}': "not_object", '{"a":{},"id":"p","b":[{},[1]]}': "ok",
    "": "not_object", "\t\n": "not_object", "null\n": "not_object", '{"id":"j"': "not_object",
}


def test_one_object(spark):
    when = datetime.datetime(2024, 5, 1)
    rows = [(None, t.encode(), "car", 0, i, when, 0) for i, t in enumerate(TEXTS)]
    wire = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = {bytes(r.value).decode(): r.status for r in parse_telemetry(wire).collect()}
    assert got == TEXTS
    lines = {r.offset: r.line for r in archive_envelope(wire).collect()}
    stored = {i for i, (t, status) in enumerate(TEXTS.items()) if status in ("ok", "no_id") or t.strip() in ("", "null")}
    assert set(lines) == stored
    assert all(json.loads(line) and "\n" not in line for line in lines.values())


def test_lines_as_records(spark):
    # Made up: members of unusual types and sizes.
    head = '{"timestamp":1000,"topic":"car","offset":'
    lines = {
        head + "9007199254740993}": (9007199254740993, None), head + '1,"value":"abc"}': (1, '"abc"'), head + '2,"value":"5"}': (2, '"5"'),
        head + '3,"value":5.5}': (3, "5.5"), head + '4,"value":true}': (4, "true"), head + '5,"value":"true"}': (5, '"true"'),
        head + '6,"value":[1,"a"]}': (6, '[1,"a"]'), head + '7,"value":"[1]\\n"}': (7, '"[1]\\n"'), head + '8,"value":{"a":1}}': (8, '{"a":1}'),
        head + '"9"}': None, '{"timestamp":1000,"topic":5,"offset":10}': None, '{"timestamp":1000,"topic":true,"offset":11}': None,
        '{"timestamp":1000,"topic":{"a":1},"offset":12}': None, '{"timestamp":1000,"topic":"13","offset":13}': (13, None),
    }
    stored = spark.createDataFrame([(line, "2024-05-01--00") for line in lines], "value string, bucket string")
    found = {r.offset: r.payload for r in archive_to_wire(stored).collect()}
    assert found == dict(x for x in lines.values() if x)


def test_utc_hours_across_the_end_of_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = spark.range(4).select(hour_bucket(F.timestamp_seconds(F.lit(1730606400 + 1800) + F.col("id") * 3600)).alias("h"))
        assert [r.h for r in hours.collect()] == [f"2024-11-03--{h:02d}" for h in (4, 5, 6, 7)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
