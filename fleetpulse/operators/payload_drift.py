"""Compare the members of live and archived payloads, to notice changed senders early."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from fleetpulse.operators.decode import utf8_text
from fleetpulse.schema import PAYLOAD_NAMES
from fleetpulse.session import stored

KINDS = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def member_kinds(text: str | None, inside: str | None = None) -> list[str] | None:
    """``kind:name`` of each member of a JSON object, sorted; null if the text is anything else.

    ``inside`` names a member whose object is meant instead. The last of repeated members counts.
    """
    try:
        found = json.loads(text or "", parse_int=float)
    except (ValueError, RecursionError):
        return None
    if inside is not None:
        found = found.get(inside) if isinstance(found, dict) else None
    if not isinstance(found, dict):
        return None
    return sorted(f"{KINDS[type(value)]}:{name}".encode("utf-8", "replace").decode() for name, value in found.items())


@F.pandas_udf(ArrayType(StringType()))
def payload_kinds(texts: pd.Series) -> pd.Series:
    return texts.map(member_kinds)


@F.pandas_udf(ArrayType(StringType()))
def line_kinds(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: member_kinds(text, "value"))


def payload_drift(wire: DataFrame, lines: DataFrame) -> DataFrame:
    """How many live and archived payloads hold each top-level member, by kind of value.

    Columns: member, kind, archived and live (payloads), archived_share and live_share (of all
    payloads of that source, null if it has none) and known (whether jobs read the member).
    Each log position and each distinct archive line counts once. Payloads are told apart by a
    digest or position and counted by their whole list of members, so no texts are shuffled.
    """
    live = wire.select(F.struct("partition", "offset").alias("record"), payload_kinds(utf8_text(F.col("value"))).alias("members"))
    archived = lines.select(F.unhex(F.sha2("value", 256)).alias("record"), line_kinds("value").alias("members"))
    count = lambda df, source: df.where("members IS NOT NULL").dropDuplicates(["record"]).groupBy("members").agg(F.count("*").alias("n")).withColumn("source", F.lit(source))
    shapes = stored(count(archived, "archived").union(count(live, "live")))
    payloads = {r.source: r.n for r in shapes.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    each = shapes.select("source", "n", F.explode("members").alias("found"))
    split = F.instr("found", ":")
    counted = each.groupBy(F.expr("substr(found, instr(found, ':') + 1)").alias("member"), F.substring("found", F.lit(1), split - 1).alias("kind")).agg(
        *(F.sum(F.when(F.col("source") == source, F.col("n")).otherwise(0)).alias(source) for source in ("archived", "live"))
    )
    shares = [(F.col(source) / F.lit(payloads.get(source)).cast("double")).alias(f"{source}_share") for source in ("archived", "live")]
    return counted.select("member", "kind", "archived", "live", *shares, F.col("member").isin(PAYLOAD_NAMES).alias("known"))
