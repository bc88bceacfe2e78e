"""Mix sources to target weights by repeating or leaving out whole documents.

Each source needs a fractional number of copies of its documents. Dependent rounding by the
pivotal method turns the fractions into whole copies: two documents with a fractional share
pass words between them, in a random direction, until the share of one is nothing or all of it.
That one is settled, and the other meets the next document. The words taken from a source thus
stay within one document of the target. Documents meet in blocks of bounded size; what each
block leaves over meets again in a smaller tree of blocks until one document per source is left.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.common import cut, n_words, sized


def uniform(*parts: Column | int) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*(F.lit(x) if isinstance(x, int) else x for x in parts)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """A row per source of ``sizes`` (source, size): source, source_size, documents and target.

    Sources in code point order, null last, take ``weights`` in turn. Together they share
    ``share`` times all words; no target exceeds ``most`` times its source, and what that frees
    is shared by weight among the others. The targets are min(cap, level * weight), where the
    level follows from the sources in the order in which they reach their caps.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    caps = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = caps.withColumn("level", left / F.sum("weight").over(after))
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(reached["level"] * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", "documents", target.alias("target"))


def meet(left: Column, right: Column, seed: int) -> Column:
    """Two documents (key, size, words) with shares of words: who is settled, and who goes on.

    Words flow to the right or to the left, whichever is drawn, as far as they can. The odds
    make both documents keep their words on average.
    """
    rightward = F.least(left["words"], right["size"] - right["words"])
    leftward = F.least(right["words"], left["size"] - left["words"])

    def settle(flow: Column) -> Column:
        def state(settled: Column, taken: bool, other: Column, words: Column) -> Column:
            return F.struct(
                F.struct(settled["key"].alias("key"), F.lit(taken).alias("extra")).alias("settled"),
                F.struct(other["key"].alias("key"), other["size"].alias("size"), words.alias("words")).alias("open"),
            )

        total = left["words"] + right["words"]
        to_right = F.when(left["words"] <= right["size"] - right["words"], state(left, False, right, total)).otherwise(state(right, True, left, total - right["size"]))
        to_left = F.when(right["words"] <= left["size"] - left["words"], state(right, False, left, total)).otherwise(state(left, True, right, total - left["size"]))
        return F.when(flow, to_right).otherwise(to_left)

    draw = uniform(left["key"], right["key"], seed) * (rightward + leftward) < leftward
    return F.transform(F.array(draw), settle)[0]


def round_shares(shares: DataFrame, seed: int = 0, block: int = 256) -> DataFrame:
    """Settle ``shares`` (source, key, size, words; 0 <= words <= size) to nothing or all.

    Returns source, key and extra (whether the document is taken). Each round cuts every
    source into blocks of about ``block`` documents and leaves one open document per block,
    so a source of n documents takes about log(n) / log(block) rounds.
    """
    document = F.struct("key", "size", "words")
    counts = shares.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / block).alias("blocks"))
    blocks_left = counts.agg(F.max("blocks")).first()[0] or 1
    here = shares.join(counts, F.expr("source <=> of")).select(
        "source",F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks")).alias("block"), document.alias("document")
    )
    settled, level = [], 0
    while blocks_left:
        blocks = here.groupBy("source", "block").agg(
            F.sort_array(F.collect_list(F.struct(F.xxhash64("document.key", F.lit(seed + level)).alias("order"), "document"))).alias("all")
        )
        documents = F.transform("all", lambda x: x["document"])
        nobody = F.slice(F.transform(documents, lambda x: F.struct(x["key"].alias("key"), F.lit(False).alias("extra"))), 1, 0)
        start = F.struct(nobody.alias("settled"), documents[0].alias("open"))

        def step(state: Column, other: Column) -> Column:
            return F.transform(
                F.array(meet(state["open"], other, seed + level)),
                lambda met: F.struct(F.concat(state["settled"], F.array(met["settled"])).alias("settled"), met["open"].alias("open")),
            )[0]

        done = cut(blocks.select("source", "block", F.aggregate(F.slice(documents, 2, F.size("all")), start, step).alias("state")))
        settled.append(done.select("source", F.explode("state.settled").alias("one")))
        here = done.select("source", F.floor(F.col("block") / block).alias("block"), F.col("state.open").alias("document"))
        blocks_left = math.ceil(blocks_left / block) if blocks_left > 1 else 0
        level += 1
    last = here.select(
        "source", F.struct(F.col("document.key").alias("key"), (uniform(F.col("document.key"), seed) * F.col("document.size") < F.col("document.words")).alias("extra")).alias("one")
    )
    for part in settled:
        last = last.unionByName(part)
    return last.select("source", "one.key", "one.extra")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: id, source, size, source_size, target and copies.

    Sizes are counted in words. See ``source_targets`` for the targets. No document is taken
    more than ``most`` times, rounded up. Documents without words (null or empty text) are taken
    once for each whole copy of their source. Rows that share id and source stand for one
    document: they are sized together and give one row. A null source is a source of its own.
    """
    rows = docs.select(F.col(id_col).alias("key"), F.col(source_col).alias("source"), n_words(text_col).alias("size"))
    documents = cut(rows.groupBy("key", "source").agg(F.sum("size").alias("size")))
    targets = cut(source_targets(documents, weights, share, most)).withColumnRenamed("source", "of")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    each = documents.join(sized(targets), F.expr("source <=> of")).select(
        "source", "key", "size", "source_size", "target", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("part")
    )
    open_ = (F.col("size") > 0) & (F.col("part") > 0)
    extra = round_shares(each.where(open_).select("source", "key", F.col("size").cast("double").alias("size"), (F.col("size") * F.col("part")).alias("words")), seed)
    joined = each.alias("e").join(extra.alias("x"), F.col("e.key").eqNullSafe(F.col("x.key")) & F.col("e.source").eqNullSafe(F.col("x.source")), "left")
    copies = F.col("whole") + F.coalesce(F.col("extra").cast("long"), F.lit(0))
    return joined.select(F.col("e.key").alias(id_col), F.col("e.source").alias(source_col), "size", "source_size", "target", copies.alias("copies"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` (see ``mix_sources``) takes it."""
    times = cut(mixed.where("copies > 0").select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.sequence(F.lit(1), F.col("copies")).alias("_times")))
    same = docs[id_col].eqNullSafe(F.col("_id")) & docs[source_col].eqNullSafe(F.col("_source"))
    return docs.join(sized(times), same).withColumn("_time", F.explode("_times")).select(docs.columns)
