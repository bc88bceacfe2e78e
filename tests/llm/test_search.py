"""Vector search and benchmark search against brute force."""

from __future__ import annotations

import random

import numpy as np

from fleetpulse.llm.decontamination import align, find_benchmark_items, normal
from fleetpulse.llm.top_k import top_k


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    # Made up: clusters, many equal vectors, a shorter one, and rows that take no part.
    centres = rng.integers(-400, 400, (6, 24))
    rows = [(i, (centres[i % 6] + rng.integers(-90, 90, 24)).tolist()) for i in range(600)]
    rows += [(i, centres[0].tolist()) for i in range(600, 700)] + [(700, [5, -900]), (701, None), (None, [1] * 24), (702, [0] * 24)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "id long, values array<long>, rank int")
    queries = vectors.where("id % 9 = 0")
    for k, per_pass in ((10, 8192), (3, 30), (1000, 100)):
        want = {}
        good = {i: np.array(v + [0] * (24 - len(v))) for i, v in rows if i is not None and v is not None}
        for q in (i for i in good if i % 9 == 0):
            best = sorted(((-int(good[q] @ v), i) for i, v in good.items() if i != q))[:k]
            want |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
        found = top_k(vectors, queries, k, per_pass=per_pass).collect()
        assert {(r.query_id, r["rank"]): (r.id, r.score) for r in found} == want
    assert top_k(vectors, queries.limit(0)).collect() == top_k(vectors.limit(0), queries).collect() == []


def edits_within(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def damaged(rng: random.Random, text: str, edits: int) -> str:
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "q"])
    return "".join(letters)


def test_alignment_matches_edit_distance():
    rng = random.Random(5)
    for _ in range(300):
        item = "".join(rng.choice("abc ") for _ in range(rng.randint(8, 40)))
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 9))) + damaged(rng, item, rng.randint(0, 6)) + "cab"[: rng.randint(0, 3)]
        for most in (0, 2, 5):
            got, want = align(item.encode(), text.encode(), most), edits_within(item.encode(), text.encode())
            assert (got and got[0]) == (want if want <= most else None), (item, text, most)


def test_planted_items_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["th", "er", "on", "an", "re", "tion"]) for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    # Made up: items of several lengths, hidden in documents with changed case, spaces and letters.
    items = {i: text(rng.randint(5, 60)) for i in range(40)} | {40: None, 41: "", 42: "short", 43: text(1500)}
    docs, planted = {-1: None, -2: "", -3: text(30_000)}, set()
    for i in range(300):
        docs[i] = text(rng.randint(1, 400))
        if i % 3 == 0 and items[item := rng.choice([*range(40), 43])]:
            most = int(len(normal(items[item])) * 0.05)
            copy = damaged(rng, items[item], rng.randint(0, most))
            docs[i] = f"{docs[i]} {copy.upper() if i % 2 else copy.replace(' ', '  ')} {text(3)}"
            planted.add((i, item))
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, start int")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_benchmark_items(frame, benchmark).collect()
    assert planted <= {(r.doc_id, r.item_id) for r in found}
    for r in found:
        item, doc = normal(items[r.item_id]), normal(docs[r.doc_id])
        assert edits_within(item[:200], doc[max(0, r.start - 20) : r.end + 5]) <= len(item) * 0.05
    assert {r.doc_id for r in found} - {i for i, _ in planted} <= {r.doc_id for r in found if len(normal(items[r.item_id])) < 60}
    assert find_benchmark_items(frame, benchmark.limit(0)).collect() == find_benchmark_items(frame.limit(0), benchmark).collect() == []
