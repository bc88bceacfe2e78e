"""Find and account for stored rows that concern given vehicles."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.decode import utf8_text


def concerns(columns: list[str], ids: Iterable[str]) -> Column:
    """Whether a text or byte column names one of ``ids``, as a whole word in any letter case.

    Rows are searched as text, so that torn and undecodable ones are found too.
    """
    words = "|".join(re.escape(i) for i in sorted(ids))
    if not words:
        return F.lit(False)
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{words})(?![\p{{L}}\p{{N}}])"
    found = [F.coalesce(utf8_text(F.col(c)).rlike(pattern), F.lit(False)) for c in columns]
    return F.array_contains(F.array(*found), True)


def erasure_report(before: DataFrame, after: DataFrame, part: str) -> DataFrame:
    """Rows per part of a store before and after an erasure: part, rows_before, erased, rows_after."""
    sides = before.select(F.col(part).alias("part"), F.lit(1).alias("b"), F.lit(0).alias("a"))
    sides = sides.union(after.select(F.col(part), F.lit(0), F.lit(1)))
    return sides.groupBy("part").agg(
        F.sum("b").alias("rows_before"), F.sum(F.col("b") - F.col("a")).alias("erased"), F.sum("a").alias("rows_after")
    )
