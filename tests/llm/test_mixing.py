"""Mixing keeps every source near its target and repeats no document too often."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from fleetpulse.llm.mixing import mix_sources, source_targets


def shared(sizes: dict, weights, share, most) -> dict:
    """Targets by repeated sharing: what exceeds a cap goes to the sources still below theirs."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s] + 1e-9}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_match_repeated_sharing(spark):
    sizes = {"a": 10, "b": 900, "ä": 40, "c": 0, None: 300, "Z": 77}
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(df, (3.0, 1.0, 2.0), 1.5, 2.0).collect()}
    assert got == pytest.approx(shared(sizes, (3.0, 1.0, 2.0), 1.5, 2.0))


def test_documents_are_taken_whole_and_near_the_target(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = mix_sources(docs).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id]))
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)


def test_odd_rows(spark):
    # Made up: null ids, texts and sources, a repeated row, and columns named like the results.
    rows = [(1, "a b c", "s", 7), (1, "a b c", "s", 7), (None, "x y", None, 7), (None, None, "s", 7), (2, "", "s", 7), (3, "w " * 5000, "t", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = {(r.doc_id, r.source): r.size for r in mix_sources(docs).collect()}
    assert got == {(1, "s"): 6, (None, None): 2, (None, "s"): 0, (2, "s"): 0, (3, "t"): 5000}
    assert mix_sources(docs.limit(0)).collect() == []


def test_copies_are_fair_on_average(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "ab"[i % 2]) for i in range(1500)], "doc_id long, text string, source string")
    rows = mix_sources(docs, weights=(1.0, 5.0), share=0.6, most=1.0).collect()
    for s in "ab":
        own = [r for r in rows if r.source == s]
        ratio = own[0].target / own[0].source_size
        for n in range(1, 8):
            copies = [r.copies for r in own if r.size == n]
            assert sum(copies) / len(copies) == pytest.approx(ratio, abs=0.17)
