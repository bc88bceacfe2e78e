"""The command line writes a job's rows as Parquet."""

from __future__ import annotations

import collections
import uuid

from fleetpulse.__main__ import main
from fleetpulse.plans import reports
from fleetpulse.session import checkpoint_root


def test_report_command_writes_the_job_rows(spark, sf01):
    out = f"{checkpoint_root(spark)}/cli-{uuid.uuid4().hex}"
    main(["report", "count_by_model", sf01, out])
    got = collections.Counter(tuple(r) for r in spark.read.parquet(out).collect())
    want = collections.Counter(tuple(r) for r in reports.count_by_model(spark, sf01).collect())
    assert got == want


def test_model_mix_messages_are_published_as_json(spark, sf01):
    import json

    from fleetpulse.plans.charts import publish_model_mix

    sink = f"{checkpoint_root(spark)}/analysis-{uuid.uuid4().hex}"
    publish_model_mix(spark, sf01, sink)
    rows = spark.read.parquet(sink).collect()
    keys = sorted(json.loads(r["key"])["region"] for r in rows)
    assert keys == sorted(["eu", "eu", "na", "apac"])
    for r in rows:
        assert r["topic"] == "region-analysis"
        value = json.loads(r["value"])
        assert set(value) == {"results", "jsonGraph"}
        assert len(value["jsonGraph"]["x"]) == len(value["jsonGraph"]["y"])
