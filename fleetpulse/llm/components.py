"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b): id and component, the smallest id it is linked with.

    Alternates two steps until nothing changes: larger neighbours, then smaller ones, are
    linked to the smallest neighbour instead. The number of rounds grows with the logarithm of
    the longest chain. The links stay distributed; each round is stored in the checkpoint folder.
    """
    ordered = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut(ordered(links)), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = cut(ordered(links.join(least, "a").select("b", "least").toDF("a", "b").union(least)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
