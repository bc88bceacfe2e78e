"""The corpus operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import chat, conversation_repair, decontamination, html_text, mixing, near_duplicates, packing, quality, secret_scan, token_counts, top_k, toxicity
from fleetpulse.llm.labelled import held_out
from fleetpulse.session import scratch_dir, table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = spark.read.parquet(table(tables_dir, "documents"))
    return token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes from every document, with its source's size and target."""
    mixed = mixing.mix_sources(spark.read.parquet(table(tables_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and loss targets as read back from training windows."""
    read = chat.read_windows(chat.format_windows(turns))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    target = F.array_join("targets", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(target).cast("long").alias("loss_chars"),
        F.sha2(target, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed training sequences of 2,048 token ids."""
    docs = spark.read.parquet(table(tables_dir, "documents"))
    return packing.pack_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), end_id=50256)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(table(tables_dir, "documents"))
    labels = spark.read.parquet(table(tables_dir, "labels")).where(~held_out("doc_id"))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(table(tables_dir, "documents"))
    labels = spark.read.parquet(table(tables_dir, "labels")).where(~held_out("doc_id"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return near_duplicates.group_near_duplicates(spark.read.parquet(table(tables_dir, "documents")))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, with at most 5 % of it changed."""
    return decontamination.find_benchmark_items(
        spark.read.parquet(table(tables_dir, "documents")), spark.read.parquet(table(tables_dir, "benchmark"))
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding, in steps of 1/1024."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = spark.read.parquet(table(tables_dir, "embeddings")).where(F.forall("embedding", sound)).select(F.col("vec_id").alias("id"), values.alias("values"))
    found = top_k.top_k(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other surroundings."""
    return html_text.extract_text(spark.read.parquet(table(tables_dir, "pages"))).withColumn("n_chars", F.length("text").cast("long"))


def _repair_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits, which come in order and in small parts."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def row() -> list:
        return [current, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()]

    current, audit = None, None
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if audit is None or part["conv_id"] != current:
                if audit is not None:
                    done.append(row())
                current, audit, digest, started = part["conv_id"], [], hashlib.sha256(), False
                gaps = illegal = cost = 0
                faults, turn, initial = {"blank": 0, "duplicate": 0, "truncated": 0}, None, None
            for edit in part["edits"]:
                audit.append(edit["edit"])
                cost += conversation_repair.COSTS[edit["edit"]]
                if edit["edit"] != conversation_repair.DELETE:
                    digest.update((("\n" if started else "") + edit["role"] + ":" + edit["text"]).encode())
                    started = True
                    cost += conversation_repair.TRUNCATED * (edit["fault"] == "truncated")
                if edit["edit"] != conversation_repair.INSERT:
                    if edit["fault"]:
                        faults[edit["fault"]] += 1
                    if edit["turn"] is not None:
                        gaps += 0 if turn is None else max(edit["turn"] - turn - 1, 0)
                        turn = edit["turn"]
                    illegal += initial is not None and initial + edit["old_role"][:1] not in ("su", "ua", "au")
                    initial = edit["old_role"][:1]
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done])
    if audit is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row()))])


def repaired_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what was wrong with its turns, the edits that repair it and a digest of the result."""
    edit = F.struct("place", "step", "edit", F.col("turn").cast("long").alias("turn"), "old_role", "fault", "role", "text")
    # Sixteen turns at a time, so that a long conversation comes in few rows and is never held whole.
    edits = conversation_repair.repair_conversations(turns)
    parts = edits.groupBy("conv_id", F.shiftright("place", 4).alias("part")).agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_repair_digests, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, where, and a digest of the places."""
    docs = spark.read.parquet(table(tables_dir, "documents"))
    found = secret_scan.scan_versions(docs, f"{scratch_dir(spark, 'secrets')}/ledger")
    count = lambda rule: F.size(F.filter("spans", lambda x: x["rule"] == rule)).cast("long").alias(f"n_{rule}")
    spans = F.array_join(F.transform("spans", lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])), ",")
    return found.select("doc_id", *(count(r.name) for r in secret_scan.RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
