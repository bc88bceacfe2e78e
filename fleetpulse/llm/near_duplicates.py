"""Group documents whose sets of word shingles are nearly equal, by an exact similarity join.

Sets are joined through keys that two similar sets must share. All shingles have one order,
rare ones first, and similar sets share the first elements of their intersection within a short
prefix of each. Small sets enumerate all pairs of prefix elements as keys; such pairs are
seldom shared by chance. For large sets that would be too many keys, so they scan inverted
lists of single prefix elements. The size where one becomes cheaper than the other follows from
the measured length of the lists.

Large groups of copies never meet pairwise. Sets that are equal are joined as one. Under each
key the set with most in common with the others is the centre, and each set is first compared
with the centre it shares most keys with. Only sets that are then still in different groups,
but share a key, are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.common import batches_of_few_mb, cut, cut_to_table, keep_ids, small_batches
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.shingles import Shingler, mix

#: Shingles in at least so many documents are ordered by frequency; the rest come first.
FREQUENT = 8
#: Most frequent shingles whose frequencies are broadcast (8 bytes each); the order of the others does not depend on them.
MOST_FREQUENT = 1_000_000
#: Shingles that a task gathers before it counts them.
COUNTED_TOGETHER = 500_000


def set_digests(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) as id, n (shingles) and two digests that equal sets share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in small_batches(batches):
            digests = [(len(s), s.sum(), mix(s ^ np.uint64(7)).sum()) for s in shingler(batch.column(1).to_pylist())]
            columns = np.array(digests, np.uint64).reshape(-1, 3).astype(np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", "n", "d1", "d2"])

    return docs.mapInArrow(run, "id long, n long, d1 long, d2 long")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) as id and hashes, the set of its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in small_batches(batches):
            sets = [s.view(np.int64) for s in shingler(batch.column(1).to_pylist())]
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets)))], ["id", "hashes"])

    return docs.mapInArrow(run, "id long, hashes array<long>")


def frequencies(docs: DataFrame, shingles: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The most frequent shingles (first 32 bits of the hash, sorted), their counts, and the mean list length of the rest.

    Tasks count what they read and send sorted arrays by range of hashes; each range holds a
    million values or so, however large the corpus is.
    """
    ranges = max(1, 1 << math.ceil(math.log2(max(1, shingles / 1_000_000))))

    def counts_by_range(every: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(every), return_counts=True)
        at = np.searchsorted(values, (np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(ranges))
        parts = [(values[a:b], counts[a:b].astype(np.uint32)) for a, b in zip(at[:-1], at[1:], strict=True)]
        once = [v[c == 1].tobytes() for v, c in parts]
        more = [np.concatenate([v[c > 1], c[c > 1]]).tobytes() for v, c in parts]
        return pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())], ["range", "once", "more"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, every, size = Shingler(), [], 0
        for batch in small_batches(batches):
            for s in shingler(batch.column(0).to_pylist()):
                every.append((s >> np.uint64(32)).astype(np.uint32))
                size += len(s)
                if size >= COUNTED_TOGETHER:
                    yield counts_by_range(every)
                    every, size = [], 0
        if every:
            yield counts_by_range(every)

    def add(group: pd.DataFrame) -> pd.DataFrame:
        values = [np.frombuffer(x, np.uint32) for x in group["once"]]
        counts = [np.ones(len(x), np.uint32) for x in values]
        for x in group["more"]:
            v, c = np.frombuffer(x, np.uint32).reshape(2, -1)
            values.append(v)
            counts.append(c)
        values, counts = np.concatenate(values), np.concatenate(counts)
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
        total = np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts
        often = total >= FREQUENT
        rest = pd.DataFrame({"value": [-1], "count": [int(total[~often].sum())], "lists": [int((~often).sum())]})
        return pd.concat([pd.DataFrame({"value": values[first][often].astype(np.int64), "count": total[often], "lists": 0}), rest])

    counted = cut(docs.select("text").mapInArrow(count, "range int, once binary, more binary").groupBy("range").applyInPandas(add, "value long, count long, lists long"))
    rest = counted.where("value < 0").agg(F.sum("count"), F.sum("lists")).first()
    least, kept = FREQUENT, 0
    for r in counted.where("value >= 0").groupBy(F.floor(F.log2("count")).alias("bits")).agg(F.count("*").alias("n")).orderBy(F.desc("bits")).collect():
        kept += r.n
        if kept > MOST_FREQUENT:
            least = 1 << (r.bits + 1)
            break
    often = counted.where((F.col("value") >= 0) & (F.col("count") >= least)).orderBy("value").select("value", "count").toPandas()
    return often["value"].to_numpy(np.uint32), often["count"].to_numpy(np.uint32), (rest[0] or 0) / max(1, rest[1] or 0)


def least_common(n: int, percent: int) -> tuple[int, int]:
    """Shingles that a set of ``n`` shares with any similar set that is no smaller, and with any similar one."""
    return -(-2 * percent * n // (100 + percent)), -(-percent * n // 100)


def subset_boundary(percent: int, list_length: float) -> int:
    """The largest size at which pairs of prefix elements are fewer than the rows met in inverted lists."""
    n = 1
    while True:
        prefix = n + 1 - least_common(n + 1, percent)[1] + 1
        if (prefix + 1) * prefix / 2 > prefix * (1 + list_length):
            return n
        n += 1


def join_keys(docs: DataFrame, percent: int, boundary: int, often: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Keys of every set of ``docs`` (id, text), with their traits in one number (see :func:`traits`).

    Most rows are shuffled only to find that no other set has their key, so they are kept small.
    ``room`` is the most that a set can share with another when this key is the first that they
    share. ``short`` and ``long`` tell whether the key counts when the set is the smaller or the
    larger one of a pair.
    """
    shared = docs.sparkSession.sparkContext.broadcast((often.tobytes(), counts.tobytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, counts = (np.frombuffer(x, np.uint32) for x in shared.value)
        shingler = Shingler()

        def keys(doc: int, s: np.ndarray) -> Iterator[tuple]:
            n = len(s)
            if n == 0:
                return
            if len(often):
                top = (s >> np.uint64(32)).astype(np.uint32)
                at = np.minimum(np.searchsorted(often, top), len(often) - 1)
                s = s[np.argsort(np.where(often[at] == top, counts[at], 0), kind="stable")]
            as_short, as_long = least_common(n, percent)
            if n <= boundary:
                first, second = np.triu_indices(min(n, n - as_long + 2), 1)
                yield mix(s[first] * np.uint64(3) + s[second]), doc, n, n - second + 1, second < n - as_short + 2, np.ones(len(first), bool)
            if n > boundary or 100 * n >= percent * boundary:
                place = np.arange(n - (as_long if n > boundary else as_short) + 1)
                yield s[place], doc, n, n - place, place <= n - as_short, np.full(len(place), n > boundary)

        for batch in small_batches(batches, 250):
            found = [k for doc, s in zip(batch.column(0).to_pylist(), shingler(batch.column(1).to_pylist()), strict=True) for k in keys(doc, s)]
            for part in [found] if found else []:
                sizes = [len(k[0]) for k in part]
                n, (room, short, long) = np.repeat([k[2] for k in part], sizes), (np.concatenate([k[i] for k in part]).astype(np.int64) for i in (3, 4, 5))
                arrays = [np.concatenate([k[0] for k in part]).view(np.int64), np.repeat([k[1] for k in part], sizes), room << 32 | n << 2 | short << 1 | long]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["key", "id", "traits"])

    return docs.mapInArrow(run, "key long, id long, traits long")


def traits(packed: str) -> list[Column]:
    """room, n, short and long of a key, from the number that holds them in this order."""
    bits = F.col(packed)
    room, n = F.shiftright(bits, 32).cast("int"), F.shiftright(bits.bitwiseAND(0xFFFFFFFF), 2).cast("int")
    return [room.alias("room"), n.alias("n"), (bits.bitwiseAND(2) != 0).alias("short"), (bits.bitwiseAND(1) != 0).alias("long")]


def possible(a: str, b: str, percent: int) -> Column:
    """Whether the sets of rows ``a`` and ``b`` can be similar, given that they share this key first."""
    c = lambda side, name: F.col(f"{side}.{name}")
    roles = ((c(a, "n") <= c(b, "n")) & c(a, "short") & c(b, "long")) | ((c(b, "n") <= c(a, "n")) & c(b, "short") & c(a, "long"))
    return roles & ((100 + percent) * F.least(c(a, "room"), c(b, "room")) >= percent * (c(a, "n") + c(b, "n")))


def similar(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of distinct ids whose shingle sets are similar, by exact comparison.

    Nothing is grouped after the joins, so that Spark may split an id that many pairs share.
    """
    pairs = cut(pairs)
    ids = cut(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    sets = shingle_sets(keep_ids(docs, ids, "id"))
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common, all_ = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
    return cut(both.where(100 * common >= percent * (all_ - common)).select("a", "b"))


def group_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_shingles and component_id (the smallest id reachable by links) for every row.

    Two documents are linked when 100 * common shingles >= ``percent`` * all shingles of both;
    ``percent`` must exceed 50, so that similar sets share two elements unless they are equal.
    Null and empty texts have no shingles and no links. Rows that share an id count as linked.
    Rows with a null id take part through other rows with the same set only. Other columns are
    ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    with batches_of_few_mb(docs.sparkSession):
        grouped = components(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), percent)
    return grouped.withColumnRenamed("id", id_col)


def components(docs: DataFrame, percent: int) -> DataFrame:
    """``docs`` (id, text) as id, n_shingles and component_id. All that reads texts runs before it returns."""
    sizes = cut(set_digests(docs))
    classes = cut(sizes.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("first")))
    often, counts, list_length = frequencies(docs, sizes.agg(F.sum("n")).first()[0] or 0)
    boundary = subset_boundary(percent, list_length)
    firsts = docs.where(F.col("id").isNotNull()).transform(keep_ids, classes.where("first is not null").select(F.col("first").alias("id")).distinct(), "id")
    keys = join_keys(firsts, percent, boundary, often, counts)
    centres = keys.groupBy("key").agg(F.count("*").alias("size"), F.max(F.struct("traits", "id")).alias("centre")).where("size > 1")
    centre = F.struct(F.col("centre.id").alias("id"), *traits("centre.traits")).alias("centre")
    lists = cut_to_table(keys.join(centres, "key").select("key", "id", *traits("traits"), "size", centre))

    to_centre = lists.select(F.struct("id", "n", "room", "short", "long").alias("x"), F.col("centre").alias("y"))
    best = to_centre.where("x.id <> y.id").where(possible("x", "y", percent)).groupBy("x.id", F.col("y.id").alias("centre")).agg(F.count("*").alias("shared"))
    best = best.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("shared", F.col("centre"))).alias("best")).select("a", F.col("best.centre").alias("b"))
    links = similar(best, docs, percent)

    groups = connected_components(links)
    grouped = lists.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).drop("centre", "size")
    centre_groups = lists.select("key", F.col("centre.id").alias("id")).distinct().join(groups, "id", "left").select("key", F.coalesce("component", "id").alias("main"))
    grouped = cut_to_table(grouped.join(centre_groups, "key"))
    strays = grouped.where("component <> main")
    pairs = strays.alias("x").join(grouped.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & possible("x", "y", percent))
    pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    links = links.union(similar(pairs, docs, percent))

    groups = connected_components(links)
    classes = classes.join(groups, classes["first"] == groups["id"], "left").select("n", "d1", "d2", F.coalesce("component", "first").alias("component"))
    return sizes.join(classes, ["n", "d1", "d2"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
