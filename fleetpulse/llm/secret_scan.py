"""Find secrets in every historical version of every text, reading each content once.

A content is known by its SHA-256. A ledger, a stored table that grows with every run, holds what
each version of each rule found in it. A run scans only contents and rule versions that the
ledger lacks, and joins the findings back to all paths that hold the content. A run that fails
adds nothing, or whole rows that the next run need not repeat.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.common import cut, free_name, number_rows, sized
from fleetpulse.sources.topic import exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, from the left, whose ``group`` has ``least`` characters or more.

    Raise ``version`` with every change, so that known contents are scanned again.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


#: A value given to a name that promises a secret, a cloud access key, and a long hexadecimal string.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

LEDGER = "blob binary, rule string, version int, spans array<struct<start: int, end: int>>"


def read_ledger(like: DataFrame, ledger: str) -> DataFrame:
    """The rows of a ledger, none if it doesn't exist yet."""
    spark = like.sparkSession
    return spark.read.schema(LEDGER).parquet(ledger) if exists(spark, ledger) else spark.createDataFrame([], LEDGER)


def current(rules: Sequence[Rule]) -> Column:
    """Whether a row of the ledger belongs to one of ``rules`` in its present version."""
    return functools.reduce(Column.__or__, [(F.col("rule") == r.name) & (F.col("version") == r.version) for r in rules])


def scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows for the ledger from distinct ``texts`` (blob, text, seen), each without the rules in its bits ``seen``."""

    def found(i: int, rule: Rule) -> Column:
        # The lengths of the text before, between and after the matches give their places.
        matches = F.col(f"matches{i}")
        gaps = F.when(F.size(matches) > 0, F.transform(F.split("text", rule.pattern, -1), F.length))
        return F.when(matches.isNotNull(), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version"), matches.alias("matches"), gaps.alias("gaps")))

    matches = [
        F.when(F.col("seen").bitwiseAND(1 << i) == 0, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))).alias(f"matches{i}")
        for i, rule in enumerate(rules)
    ]
    rows = texts.select("blob", "text", *matches)
    rows = rows.select("blob", F.inline(F.array_compact(F.array(*(found(i, rule) for i, rule in enumerate(rules))))))
    parts = rows.select("blob", "rule", "version", F.posexplode_outer(F.arrays_zip("matches", "gaps")).alias("k", "part"))
    parts = parts.select("blob", "rule", "version", "k", "part.gaps", F.length("part.matches").alias("length"), kept(rules).alias("kept"))
    before = Window.partitionBy("blob", "rule", "version").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("gaps") + F.col("length")).over(before), F.lit(0)) + F.col("gaps")
    placed = parts.withColumn("start", start.cast("int"))
    span = F.when(F.col("kept"), F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    return placed.groupBy("blob", "rule", "version").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def kept(rules: Sequence[Rule]) -> Column:
    """Whether a match is long enough for its rule."""
    out = F.lit(False)
    for rule in rules:
        match = F.col("part.matches")
        value = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        out = F.when(F.col("rule") == rule.name, F.length(value) >= rule.least).otherwise(out)
    return out


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``versions``: its id, blob (SHA-256 of the text) and spans (start, place, rule, end).

    ``ledger`` is the folder of the ledger, which this call extends. ``place`` is the rule's
    place in ``rules``. Spans count characters from 0, with the end exclusive, and are sorted.
    Null texts count as empty. Repeated ids and rows keep a row each; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = free_name(versions, "row")
    rows = number_rows(versions, row)
    blobs = cut(rows.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("blob")))
    known = read_ledger(versions, ledger).where(current(rules))
    bits = F.lit(0)
    for i, rule in enumerate(rules):
        bits = F.when(F.col("rule") == rule.name, 1 << i).otherwise(bits)
    seen = known.groupBy("blob").agg(F.bit_or(bits).alias("seen"))
    first = blobs.groupBy("blob").agg(F.min("row").alias("row")).join(seen, "blob", "left")
    unseen = cut(first.select("row", F.coalesce("seen", F.lit(0)).alias("seen")).where(F.col("seen") < (1 << len(rules)) - 1))
    texts = rows.select(F.col(row).alias("row"), text.alias("text")).join(sized(unseen), "row").withColumn("blob", F.unhex(F.sha2("text", 256)))
    scan(texts, rules).write.mode("append").parquet(ledger)

    place = F.array_position(F.array(*(F.lit(r.name) for r in rules)), F.col("rule")).cast("int") - 1
    spans = read_ledger(versions, ledger).where(current(rules)).select("blob", "rule", place.alias("place"), F.inline("spans"))
    found = spans.groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", "place", "rule", "end"))).alias("spans"))
    return blobs.join(found, "blob", "left").select(F.col("id").alias(id_col), "blob", F.coalesce("spans", F.array()).alias("spans"))
