"""Turn raw documents into packed training sequences.

Each stage takes what the one before has kept, as a stored table, and decides on all of it.
Decisions are about rows, not ids, because ids can be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import batches_of_few_mb, drop_ids, n_words, number_rows
from fleetpulse.llm.decontamination import find_benchmark_items
from fleetpulse.llm.labelled import held_out
from fleetpulse.llm.mixing import mix_sources, repeat_documents
from fleetpulse.llm.near_duplicates import group_near_duplicates
from fleetpulse.llm.packing import pack_tokens
from fleetpulse.llm.quality import fit_quality, score_quality
from fleetpulse.llm.queries import tokenizer_file
from fleetpulse.session import scratch_dir, table

#: Documents scored lower are rejected.
LEAST_QUALITY = 0.3
#: Column that tells rows apart within a stage.
ROW = "_row"


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like the bad labelled ones."""
    labels = spark.read.parquet(table(sf_dir, "labels")).where(~held_out("doc_id"))
    rows = number_rows(docs, ROW)
    scored = score_quality(rows, fit_quality(docs, labels), id_col=ROW)
    with batches_of_few_mb(spark):
        return drop_ids(rows, scored.where(F.col("score") < LEAST_QUALITY).select(ROW), ROW).drop(ROW)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicates, only the first row stays; so it does of rows without words that share an id."""
    rows = number_rows(docs, ROW)
    copies = group_near_duplicates(rows, id_col=ROW).where(F.col(ROW) != F.col("component_id")).select(ROW)
    wordless = rows.where((n_words("text") == 0) & F.col("doc_id").isNotNull()).select("doc_id", ROW)
    firsts = wordless.groupBy("doc_id").agg(F.min(ROW).alias(ROW)).select(ROW)
    return drop_ids(rows, copies.union(wordless.select(ROW).join(firsts, ROW, "left_anti")), ROW).drop(ROW)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also a slightly changed one."""
    rows = number_rows(docs, ROW)
    with batches_of_few_mb(spark):
        found = find_benchmark_items(rows, spark.read.parquet(table(sf_dir, "benchmark")), id_col=ROW)
        return drop_ids(rows, found.select(ROW), ROW).drop(ROW)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    rows = number_rows(docs, ROW)
    return repeat_documents(rows, mix_sources(rows, id_col=ROW), id_col=ROW).drop(ROW)


def write_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids."""
    return pack_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), end_id=50256)


STAGES = [
    ("quality", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", balance_sources),
    ("packed sequences", write_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; each result is stored and read again."""
    docs, folder = spark.read.parquet(table(sf_dir, "documents")), scratch_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
