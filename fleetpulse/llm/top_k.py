"""Exact search for the vectors with the highest inner products, in three phases.

A vector's score is the sum of its partial scores over a few slices of the dimensions. First,
every task lists the vectors with the best partial scores of each slice. The k-th highest total
among those listed is a cutoff that every result reaches. Second, a vector can only
reach that cutoff if one of its slices reaches an equal part of it, so tasks collect the vectors
that pass this uniform threshold. Third, they add up the exact scores of these, and send on
only those that reach the cutoff; the k best of them are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.common import cut

#: Partial scores computed at once, which bounds a task's memory.
CELLS = 1_000_000


def matrix(column: pa.ListArray, width: int, kind: str) -> np.ndarray:
    """Vectors as rows; shorter ones continue with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Partials:
    """Partial scores of blocks of vectors with every query, a query's own vector left out."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, slices: int):
        self.ids, self.queries, self.slices = query_ids, queries, slices

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of vectors, scores (slices by queries by vectors), and which of them take part."""
        step = max(1, CELLS // max(1, len(self.ids)))
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), matrix(batch.column(1), self.queries.shape[1], self.queries.dtype)
            for i in range(0, len(ids), step):
                block = vectors[i : i + step]
                parts = np.stack([self.queries[:, k :: self.slices] @ block[:, k :: self.slices].T for k in range(self.slices)])
                yield ids[i : i + step], parts, self.ids[:, None] != ids[i : i + step]


def search_block(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int, slices: int) -> DataFrame:
    """query_id, id and score of the ``k`` best vectors of every query, and of few others."""
    partials = Partials(query_ids, queries, slices)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase one: the vectors with each slice's best partial scores, their totals, and the slice's lowest score."""
        shape = (slices, len(query_ids))
        top, low = np.full((*shape, 0), -np.inf), np.full(shape, np.inf)
        ids, totals = np.zeros((*shape, 0), np.int64), np.zeros((*shape, 0), np.int64)
        for block, parts, others in partials.blocks(batches):
            low = np.minimum(low, np.where(others, parts, np.inf).min(2))
            top = np.concatenate([top, np.where(others, parts, -np.inf)], 2)
            ids = np.concatenate([ids, np.broadcast_to(block, parts.shape)], 2)
            totals = np.concatenate([totals, np.broadcast_to(parts.sum(0).astype(np.int64), parts.shape)], 2)
            if top.shape[2] > k:
                keep = np.argpartition(-top, k - 1, 2)[:, :, :k]
                top, ids, totals = (np.take_along_axis(x, keep, 2) for x in (top, ids, totals))
        s, q, _ = np.indices(top.shape).reshape(3, -1)
        found = np.isfinite(top.ravel())
        columns = q, s, ids.ravel(), totals.ravel(), np.repeat(low.ravel(), top.shape[2])
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in columns], ["query", "slice", "id", "total", "low"])

    lists = cut(vectors.mapInArrow(best, "query long, slice long, id long, total long, low double"))
    lows = np.zeros((slices, len(query_ids)))
    for r in lists.groupBy("query", "slice").agg(F.min("low").alias("low")).toLocalIterator():
        lows[r.slice, r.query] = r.low
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("total"), "id"))
    reached = np.full(len(query_ids), -np.inf)  # with fewer than k vectors, all suffice
    for r in lists.select("query", "id", "total").distinct().withColumn("place", place).where(F.col("place") == k).toLocalIterator():
        reached[r.query] = r.total

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phases two and three: exact scores of vectors with a slice over the uniform threshold, if they reach the total."""
        part = (reached - lows.sum(0)) / slices
        part = np.where(np.isfinite(part), part - 1e-9 * np.abs(part) - 1e-3, part)  # sums may differ in the last digits
        for block, parts, others in partials.blocks(batches):
            q, v = np.nonzero(others & ((parts - lows[:, :, None]).max(0) >= part[:, None]))
            score = parts[:, q, v].sum(0)
            enough = score >= reached[q]
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[q[enough]]), pa.array(block[v[enough]]), pa.array(score[enough].astype(np.int64))], ["query_id", "id", "score"])

    return vectors.mapInArrow(sufficient, "query_id long, id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, slices: int = 2, per_pass: int = 8192) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every query: query_id, rank, id and score.

    ``vectors`` and ``queries`` have columns id (long, unique) and values (array of long without
    nulls); null ids and values take no part. A query's own id is left out of its result, and
    ties go to the smaller id. A shorter vector counts as continued by zeros. Queries are
    searched in blocks of at most ``per_pass``, which tasks hold in memory; each block is one
    search over all vectors. Among equal vectors, only the k + 1 smallest ids can be results.
    Scores must fit 64 bits.
    """
    vectors, queries = (df.where(F.col("id").isNotNull() & F.col("values").isNotNull()).select("id", "values") for df in (vectors, queries))
    same = F.row_number().over(Window.partitionBy("values").orderBy("id"))
    candidates = cut(vectors.withColumn("same", same).where(F.col("same") <= k + 1).drop("same"))
    queries = cut(queries)
    largest = lambda df: df.agg(F.max(F.size("values")), F.max(F.array_max(F.transform("values", lambda x: F.abs(x)))), F.count("*")).first()
    (width, high, _), (query_width, query_high, n) = largest(candidates), largest(queries)
    width = max(width or 1, query_width or 1)
    kind = "float64" if (high or 0) * (query_high or 0) * width < 1 << 53 else "int64"
    blocks = max(1, math.ceil(n / per_pass))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = own.column("id").to_numpy()
        values = own.column("values").combine_chunks() if own.num_rows else pa.array([], pa.list_(pa.int64()))
        pairs = search_block(candidates, ids, matrix(values, width, kind), k, slices)
        found = pairs if found is None else found.union(pairs)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
