"""Reports that need no JSON decoding against the same reports written in DuckDB SQL."""

from __future__ import annotations

import collections

import duckdb
import pytest

from fleetpulse.plans import report_sql, reports

CASES = [
    (reports.duplicate_delivery_report, report_sql.DUPLICATE_DELIVERY_SQL),
    (reports.late_arrival_report, report_sql.LATE_ARRIVAL_SQL),
    (reports.time_labels, report_sql.TIME_LABELS_SQL),
]


def _norm(row):
    return tuple(round(v, 3) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_plain_sql(spark, sf01, query, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW car_feed AS SELECT * FROM read_parquet('{sf01}/car_feed.parquet')")
    want = collections.Counter(_norm(r) for r in con.sql(sql).fetchall())
    got = collections.Counter(_norm(tuple(r)) for r in query(spark, sf01).collect())
    assert got == want
