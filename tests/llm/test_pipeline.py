"""Each stage's decisions take effect on what the stage before has kept."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf01, tmp_path):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    benchmark = [r.text for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect() if r.text]
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf01).write.parquet(f"{tmp_path}/{i}")
        if i < 4:
            result = spark.read.parquet(f"{tmp_path}/{i}")
            assert result.columns == docs.columns
            docs = result
            kept.append({r.doc_id: r.text for r in docs.collect()})
    good = [i for i, q in labels.items() if q == 1]
    assert sum(i in kept[0] for i in good) >= 0.97 * len(good)
    assert sum(i in kept[0] for i, q in labels.items() if q == 0) < 0.5 * sum(q == 0 for q in labels.values())
    assert max(Counter(t for t in kept[1].values() if t and t.strip()).values()) == 1
    leaked = {i for i, t in kept[1].items() if any(b in (t or "") for b in benchmark)}
    assert leaked and not leaked & set(kept[2])
    assert len(kept[1]) - len(kept[2]) <= 1.2 * len(leaked)
    times = Counter(r.doc_id for r in docs.collect())
    assert max(times.values()) == 2 and set(times) < set(kept[2])
    packed = Counter(d for r in spark.read.parquet(f"{tmp_path}/4").collect() for d, piece in zip(r.doc_ids, r.pieces) if piece == 0)
    assert packed == times


def test_rows_are_told_apart_without_ids(spark, sf01, tmp_path):
    """Missing and repeated ids change nothing about which texts a filtering stage keeps."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        want = Counter(r.text for r in stage(spark, docs, sf01).collect() if r.text and r.text.strip())
        assert sum(want.values()) < docs.where("trim(text) <> ''").count()
        # Made up: every document twice, half of them without an id and the others sharing a few.
        no_ids = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, -1 - F.col("doc_id") % 7))
        if i == 0:  # this stage learns from labelled ids, which therefore stay in the table
            no_ids = docs.union(no_ids)
        else:
            no_ids = no_ids.union(no_ids)
        no_ids.write.parquet(f"{tmp_path}/{i}")
        got = Counter(r.text for r in stage(spark, spark.read.parquet(f"{tmp_path}/{i}"), sf01).collect() if r.text and r.text.strip())
        copies = 1 if i == 1 else 2
        assert sum(got.values()) == copies * sum(want.values())
        assert i == 1 or got == Counter({t: 2 * n for t, n in want.items()})


def test_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
