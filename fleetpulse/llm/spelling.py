"""Group the spelling variants of a vocabulary: words that differ by one letter.

A word with one letter changed, added or missing keeps its first or its second half. Words meet
in tasks by such a half. Each task indexes its words by the ranks of their suffixes: the words,
with marks between them, form one text, and the suffixes that start with a given string are a
range of ranks. Extending the string by a letter to the left gives the next range. The search
matches the second half of a word exactly and extends it over the first half, allowing one
error. The same search over reversed words matches the first half and extends to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.common import cut

#: Words that share a half and are indexed together; more are split.
GROUP = 50_000


class SuffixRanks:
    """Distinct words, searchable from the end by ranges of suffix ranks."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(words)).encode("utf-32-le"), "<u4")
        self.letters, codes = np.unique(text, return_inverse=True)
        self.size, rank, compared = len(codes), codes, 1
        while True:  # ranks by twice as many letters each time, until all differ
            rank = np.unique(rank * self.size + np.roll(rank, -compared), return_inverse=True)[1]
            if rank.max() == self.size - 1:
                break
            compared *= 2
        places = np.empty(self.size, np.int64)
        places[rank] = np.arange(self.size)
        self.words = np.cumsum(codes == 0)[places] - 1
        self.before = np.sort(codes[places - 1] * self.size + np.arange(self.size))

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with ``letter``, then as those of the given ranges."""
        return np.searchsorted(self.before, letter * self.size + low), np.searchsorted(self.before, letter * self.size + high)

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indexed words that differ from ``words`` by one letter replaced or added, but not in the last ``exact`` letters.

        Returns the places of both words in their lists, and whether a letter was added.
        Words can be found more than once.
        """
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        codes = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        codes[self.letters[codes] != text] = len(self.letters)
        lengths = np.array([len(w) for w in words])
        start = np.cumsum(lengths) - lengths
        low, high = self.extend(0, np.zeros(len(words), np.int64), np.full(len(words), self.size))
        for i in range(exact.max()):
            on = np.flatnonzero(i < exact)
            low[on], high[on] = self.extend(codes[(start + lengths)[on] - 1 - i], low[on], high[on])
        # Still equal: word, letters left to match, range. Changed by one letter: also whether it was added.
        same = np.stack([np.arange(len(words)), lengths - exact, low, high])
        changed, found = np.empty((5, 0), np.int64), []
        while same.size or changed.size:
            word, left, low, high, added = changed
            letter = np.where(left > 0, codes[start[word] + np.maximum(left, 1) - 1], 0)
            low, high = self.extend(letter, low, high)
            some, ended = low < high, left == 0
            found.append((word[some & ended], self.words[low[some & ended]], added[some & ended]))
            changed = np.stack([word, left - 1, low, high, added])[:, some & ~ended]

            same = same[:, same[2] < same[3]]
            low, high = self.extend(np.arange(1, len(self.letters)), same[2][:, None], same[3][:, None])
            at, letter = np.nonzero(low < high)
            word, left, low, high = same[0][at], same[1][at], low[at, letter], high[at, letter]
            equal = (left > 0) & (codes[start[word] + np.maximum(left, 1) - 1] == letter + 1)
            step = np.stack([word, left - 1, low, high])
            same, replaced = step[:, equal], step[:, ~equal & (left > 0)]
            one_more = np.stack([word, left, low, high])
            changed = np.hstack([changed, np.vstack([replaced, np.zeros(replaced.shape[1], np.int64)]), np.vstack([one_more, np.ones(len(word), np.int64)])])
        return tuple(np.concatenate(x) for x in zip(*found))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words among the rows (word, n, backward, exact, indexed) of a task."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches).to_pandas()
    for backward, side in rows.groupby("backward"):
        indexed = side[side.indexed].drop_duplicates("word")
        asking = side[side.exact > 0]
        if not len(indexed):
            continue
        turn = (lambda w: w[::-1]) if backward else (lambda w: w)
        index = SuffixRanks([turn(w) for w in indexed.word])
        for i in range(0, len(asking), 10_000):
            some = asking[i : i + 10_000]
            a, b, added = index.near([turn(w) for w in some.word], some.exact.to_numpy())
            a, b, added = np.unique(np.stack([a, b, added]), axis=1)
            word, n = some.word.to_numpy()[a], some.n.to_numpy()[a]
            near, near_n = indexed.word.to_numpy()[b], indexed.n.to_numpy()[b]
            longer = added == 1
            yield pa.RecordBatch.from_pydict({
                "word": pa.array([*word, *near[longer]], pa.string()),
                "near": pa.array([*near, *word[longer]], pa.string()),
                "near_n": pa.array(np.concatenate([near_n, n[longer]]), pa.int64()),
            })


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (distinct word, n) that differ by one letter, both ways: word, near and near_n.

    Words need at least two letters. ``words`` is read more than once and should be stored.
    """
    size = F.length("word")
    # The shorter word's length decides where the halves part. Each word meets others of its length and one more.
    halves = F.array(*(
        F.struct(F.lit(backward).alias("backward"), (size - less).alias("shorter"), (half if less == 0 else F.lit(0)).alias("exact"), part.alias("half"))
        for less in (0, 1)
        for backward, half in ((False, F.ceil((size - less) / 2).cast("int")), (True, F.floor((size - less) / 2).cast("int")))
        for part in [F.right("word", half) if not backward else F.left("word", half)]
    ))
    key = ["backward", "shorter", "half"]
    rows = words.select("word", "n", F.inline(halves))
    large = rows.groupBy(*key).count().where(F.col("count") > GROUP).select(*key, F.ceil(F.col("count") / GROUP).cast("int").alias("slices"))
    rows = rows.join(F.broadcast(large), key, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))  # one row for 50,000 words at most
    # A slice of a large group indexes its own words, and all words of the group ask there.
    own = F.pmod(F.xxhash64("word"), F.col("slices")).cast("int")
    every = F.when(F.col("exact") > 0, F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array(own))
    rows = rows.withColumn("slice", F.explode(every)).withColumn("indexed", F.col("slice") == own)
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, words.count() // 12_500)
    spread = rows.repartition(tasks, *key, "slice").select("word", "n", "backward", "exact", "indexed")
    return spread.mapInArrow(_pairs, "word string, near string, near_n long").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """For every ``word`` with a ``form``: its root, found by following forms to the last."""
    roots = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def count_words(texts: DataFrame, text_col: str = "text", letters: int = 6, times: int = 5) -> DataFrame:
    """Runs of at least ``letters`` Latin letters that occur at least ``times`` times: word, in lower case, and n."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(rf"[A-Za-zÀ-ÿ]{{{letters},}}"), F.lit(0))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return texts.select(F.explode(runs).alias("run")).groupBy(word.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= times)


def group_spellings(texts: DataFrame, text_col: str = "text", letters: int = 6, times: int = 5, ratio: int = 5) -> DataFrame:
    """Each frequent word with its likely correct form: word, form, root, n, n_near and form_n.

    The form is the most frequent word one letter away (the first in code point order, if several
    are), if it occurs at least ``ratio`` times as often, else null. The root follows forms to
    the last; without a form it is the word itself. Only A to Z change to lower case. Null and
    empty texts hold no words; repeated rows count each time. Other columns are ignored.
    """
    words = cut(count_words(texts, text_col, letters, times))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    formed = cut(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")
    ))
    roots = follow_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
