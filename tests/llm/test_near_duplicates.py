"""Groups of near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from fleetpulse.llm import near_duplicates
from fleetpulse.llm.near_duplicates import group_near_duplicates


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def invented(seed: int) -> dict[int, str | None]:
    """Made up: copies of every length and damage, chains, a shared passage, and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(3))
    texts = [None, "", " \n", "one", "One", "a b c", "a b  C", "a b c d e", "a b c d e f", "a b c d e", "\x85 x", "\x85  X"]
    passage = [word() for _ in range(40)]
    for size in (6, 8, 9, 12, 15, 20, 30, 60, 150, 400):
        for _ in range(3):
            original = [word() for _ in range(size)]
            texts.append(" ".join(original + passage))
            last = original
            for k in range(8):
                words = list(last if k % 2 else original)
                for _ in range(rng.randint(0, 1 + size // 50)):
                    at = rng.randrange(len(words))
                    words[at : at + rng.randint(0, 1)] = [word()] * rng.randint(0, 1)
                last = words
                texts.append(" ".join(words))
    rng.shuffle(texts)
    return dict(enumerate(texts, 5))


@pytest.mark.parametrize(("seed", "frequent"), [(1, 8), (2, 2)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, frequent):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    texts = invented(seed)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs).collect()}
    assert got == brute_force(texts)


def test_tables_and_odd_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs).collect()}
    assert got == brute_force(texts)
    assert group_near_duplicates(docs.limit(0)).collect() == []
    repeated = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (2, "a B")], "doc_id long, text string")
    assert sorted(map(tuple, group_near_duplicates(repeated).collect()), key=str) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 0, None), (None, 1, 1)]


def test_python_gets_few_mb_of_text_at_once(spark, monkeypatch):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, digests = spark.conf.get(limit), near_duplicates.set_digests

    def watched(docs):
        def check(batches):
            for batch in batches:
                assert batch.nbytes < 4 << 20
                yield batch

        return digests(docs.mapInArrow(check, docs.schema))

    monkeypatch.setattr(near_duplicates, "set_digests", watched)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat(concat(id, ' some words '), 200) AS text")
    assert group_near_duplicates(docs).where("component_id = doc_id").count() == 3000
    assert spark.conf.get(limit) == before
