"""Find benchmark items that documents quote, also with small changes.

A copy of an item with at most k edits still shares a known number of q-grams with it, and all
of them lie within a band of k + 1 neighbouring diagonals (place in the document minus place in
the item). Counting shared q-grams in overlapping bands leaves few regions, which a banded
alignment then verifies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes in a q-gram, so that one fits a 64-bit value.
Q = 8
#: Bytes of benchmark text whose q-grams tasks hold at once.
ITEMS_AT_ONCE = 8_000_000
#: Bytes of document text searched together.
BLOCK = 1 << 18
#: Pairs of places with the same q-gram that are listed at once.
PAIRS = 1 << 21


def normal(text: str | None) -> bytes:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def grams(data: bytes) -> np.ndarray:
    """The q-gram at every place of ``data``."""
    out = np.zeros(max(0, len(data) - Q + 1), np.uint64)
    for i in range(min(Q, len(out))):
        out[i::Q] = np.frombuffer(data, "<u8", len(out[i::Q]), i)
    return out


def align(item: bytes, region: bytes, most: int) -> tuple[int, int] | None:
    """Fewest edits (at most ``most``) between ``item`` and a part of ``region``, and where it ends."""
    at = region.find(item)
    if at >= 0:
        return 0, at + len(item)
    text = np.frombuffer(region, np.uint8)
    slack = len(region) - len(item) + 2 * most  # diagonals from -most to slack - most
    if slack < 0:
        return None
    steps = np.arange(slack + 1)
    far = len(item) + most + 1
    row = np.where(steps >= most, 0, far)  # the part may start anywhere in the region
    for i, letter in enumerate(item):
        place = i + steps - most  # the region's letter on each diagonal
        inside = (place >= 0) & (place < len(text))
        same = inside & (text[np.clip(place, 0, len(text) - 1)] == letter)
        moved = np.minimum(row + ~same, np.append(row[1:], far) + 1)
        moved[~inside & (place != -1)] = far
        moved[place == -1] = np.append(row[1:], far)[place == -1] + 1
        row = np.minimum.accumulate(moved - steps) + steps
    ends = len(item) + steps - most
    row = np.where((ends >= 0) & (ends <= len(text)), row, far)
    best = int(row.argmin())
    return (int(row[best]), int(ends[best])) if row[best] <= most else None


class Items:
    """Benchmark items, indexed by their q-grams."""

    def __init__(self, ids: list[int], texts: list[bytes], edits: float):
        self.ids, self.texts = ids, texts
        lengths = np.array([len(t) for t in texts])
        self.most = np.floor(lengths * edits).astype(int)
        self.needed = np.maximum(1, lengths - Q + 1 - Q * self.most)
        each = [grams(t) for t in texts]
        every = np.concatenate([*each, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(texts)), [len(g) for g in each])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in each), np.zeros(0, int)])[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(self.grams)] = True

    @staticmethod
    def _slot(g: np.ndarray) -> np.ndarray:
        return (g * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def regions(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Items and diagonals around which enough q-grams agree."""
        g = grams(data)
        at = np.flatnonzero(self.maybe[self._slot(g)])
        if not len(at) or not len(self.grams):
            return
        k = np.minimum(np.searchsorted(self.grams, g[at]), len(self.grams) - 1)
        hit = self.grams[k] == g[at]
        at, k = at[hit], k[hit]
        n, width = self.count[k], 2 * len(data) + 2
        bands, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Repeated q-grams agree in very many places; these are added up slice by slice.
        slices = np.searchsorted(np.cumsum(n), np.arange(0, n.sum(), PAIRS), "right")
        for low, high in zip(slices, [*slices[1:], len(n)]):
            some, first = n[low:high], self.first[k[low:high]]
            entry = np.repeat(first - np.cumsum(some) + some, some) + np.arange(some.sum())
            item = self.item[entry]
            diagonal = np.repeat(at[low:high], some) - self.place[entry] + len(data)  # never negative here
            new, counts = np.unique(item * width + diagonal // (self.most[item] + 1), return_counts=True)
            bands, back = np.unique(np.concatenate([bands, new]), return_inverse=True)
            shared = np.bincount(back, np.concatenate([shared, counts]), len(bands)).astype(np.int64)
        item = bands // width
        beside = np.minimum(np.searchsorted(bands, bands + 1), len(bands) - 1)
        both = shared + np.where(bands[beside] == bands + 1, shared[beside], 0)
        enough = both >= self.needed[item]
        # A region whose best band has a left neighbour is found from there.
        for x, band in zip(item[enough].tolist(), (bands % width)[enough].tolist(), strict=True):
            yield x, band * (int(self.most[x]) + 1) - len(data)

    def matches(self, data: bytes, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Number of the text between ``bounds``, item id, start, end and edits of every match in ``data``."""
        seen = set()
        for x, diagonal in self.regions(data):
            item, most = self.texts[x], int(self.most[x])
            middle = min(max(diagonal + most + len(item) // 2, 0), len(data) - 1)
            doc = int(np.searchsorted(bounds, middle, "right")) - 1
            low, high = int(bounds[doc]), int(bounds[doc + 1]) - 1
            start = max(low, diagonal - most)
            end = min(high, diagonal + 3 * most + 2 + len(item))
            if found := align(item, data[start:end], most):
                key = doc, self.ids[x], (start + found[1]) // (most + 1)
                if not {key, (*key[:2], key[2] - 1), (*key[:2], key[2] + 1)} & seen:
                    yield doc, self.ids[x], max(low, start + found[1] - len(item)) - low, start + found[1] - low, found[0]
                seen.add(key)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, edits: float = 0.05, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """A row for every place where a document holds a benchmark item: ids, start, end and n_edits.

    Texts are compared in lower case with single spaces. ``edits`` is the share of an item's
    bytes that may be inserted, deleted or replaced. Places are byte offsets in the compared
    form. Null and empty texts hold nothing; items of fewer than 8 bytes say too little and are
    left out. Repeated documents are searched one by one, and other columns are ignored. The
    benchmark is searched for in blocks of a bounded size.
    """
    items = benchmark.where(F.octet_length(text_col) >= Q).select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEMS_AT_ONCE))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        kept = [(r.item, t) for r in rows if len(t := normal(r.text)) >= Q]

        def search(batches: Iterator[pa.RecordBatch], kept: list = kept) -> Iterator[pa.RecordBatch]:
            index = Items([x for x, _ in kept], [t for _, t in kept], edits)

            def of(ids: list, data: list[bytes]) -> pa.RecordBatch:
                bounds = np.cumsum([0, *(len(t) + 1 for t in data)])
                rows = [(ids[doc], *rest) for doc, *rest in index.matches(b"\n".join(data), bounds)]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "item", "start", "end", "n_edits"])

            for batch in batches:
                ids, data, size = [], [], 0
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids.append(doc)
                    data.append(normal(text.as_py()))
                    size += len(data[-1])
                    if size >= BLOCK:
                        yield of(ids, data)
                        ids, data, size = [], [], 0
                if ids:
                    yield of(ids, data)

        part = texts.mapInArrow(search, "doc long, item long, start long, end long, n_edits long")
        found = part if found is None else found.union(part)
    return found.toDF(id_col, item_col, "start", "end", "n_edits")
