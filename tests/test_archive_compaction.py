"""Compacting a text archive: what each folder holds, and what readers see if a run fails."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from fleetpulse.plans import archive
from fleetpulse.sources.topic import read_archive

HOURS = ["2024-05-01--00", "2024-05-01--01", "2024-05-01--02"]


def line(hour: int, offset: int, extra: str = "") -> str:
    return f'{{"timestamp":{1714521600000 + hour * 3600000},"topic":"car","offset":{offset}{extra}}}'


# Made up: archive lines with repetitions, torn and empty ones, and lines in the wrong hour.
STORED = {
    HOURS[0]: [line(0, 1), line(0, 1), line(1, 2), line(0, 3)[:-9], "", line(2, 4, ',"value":{"x":NaN}')],
    HOURS[1]: [line(1, 5), line(1, 2), line(0, 6), "[1]"],
    HOURS[2]: [line(2, 7), line(2, 7), '{"timestamp":"soon"}'],
}


def write(spark, root, stored):
    rows = [(v, b) for b, values in stored.items() for v in values]
    spark.createDataFrame(rows, "value string, bucket string").write.mode("append").partitionBy("bucket").text(root)


def lines(spark, root) -> Counter:
    return Counter((r.bucket, r.value) for r in read_archive(spark, root).collect())


def sound(stored) -> Counter:
    """Every usable line once, under the hour of its time."""
    out = set()
    for value in (v for values in stored.values() for v in values):
        try:
            time = json.loads(value)["timestamp"]
            out.add((HOURS[(time - 1714521600000) // 3600000], value))
        except (ValueError, TypeError):
            pass
    return Counter(out)


def test_whole_archive_and_later_files(spark, tmp_path):
    root = f"{tmp_path}/raw"
    write(spark, root, STORED)
    found = [tuple(r) for r in archive.compact_archive(spark, root).collect()]
    want = sound(STORED)
    size = lambda b: sum(len(v) for x, v in want if x == b)
    moved = [sum(v not in STORED[b] for x, v in want if x == b) for b in HOURS]
    assert found == [(b, sum(x == b for x, _ in want), size(b), m) for b, m in zip(HOURS, moved)]
    assert lines(spark, root) == want
    before = sorted(p.name for p in (tmp_path / "raw" / "_compacted").iterdir())
    again = [tuple(r) for r in archive.compact_archive(spark, root).collect()]
    assert again == [(*r[:3], 0) for r in found]
    assert sorted(p.name for p in (tmp_path / "raw" / "_compacted").iterdir()) == before
    late = {HOURS[0]: [line(0, 9), line(0, 1)]}
    write(spark, root, late)
    assert lines(spark, root) == want + Counter((HOURS[0], v) for v in late[HOURS[0]])
    archive.compact_archive(spark, root, HOURS[0], HOURS[0])
    assert lines(spark, root) == want + Counter([(HOURS[0], line(0, 9))])


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [1, 2, 0]])
def test_ranges_in_any_order(spark, tmp_path, order):
    root = f"{tmp_path}/raw"
    write(spark, root, STORED)
    for i in order:
        held = lines(spark, root)
        report = {r.bucket: r for r in archive.compact_archive(spark, root, HOURS[i], HOURS[i]).collect()}
        now = lines(spark, root)
        for bucket, r in report.items():
            texts = {v: n for (b, v), n in now.items() if b == bucket}
            assert (r.lines, r.bytes) == (sum(texts.values()), sum(len(v) * n for v, n in texts.items()))
            assert r.moved == sum((bucket, v) not in held for v in texts)
        assert all(now[b, v] == n for (b, v), n in held.items() if b not in report and b != HOURS[i])
    assert lines(spark, root) == sound(STORED)


def test_failed_run_leaves_the_archive_whole(spark, tmp_path, monkeypatch):
    root = f"{tmp_path}/raw"
    write(spark, root, STORED)
    before = lines(spark, root)

    def fail(*args):
        raise OSError("disk full")

    monkeypatch.setattr(archive, "publish_listing", fail)
    with pytest.raises(OSError):
        archive.compact_archive(spark, root)
    assert lines(spark, root) == before


def test_only_one_of_two_runs_at_once_counts(spark, tmp_path):
    root = f"{tmp_path}/raw"
    write(spark, root, STORED)
    number, listing = archive.newest_listing(spark, root)
    archive.compact_archive(spark, root)
    with pytest.raises(Exception, match="exist"):
        archive.publish_listing(spark, root, number + 1, listing)
    assert lines(spark, root) == sound(STORED)
