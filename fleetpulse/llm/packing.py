"""Tokenize documents and pack them into fixed-length training sequences.

Every document becomes its token ids and an end-of-text id. Documents longer than a sequence
are cut into pieces without loss. Each task fills sequences best-fit-decreasing: from the
longest piece to the shortest, each goes where the least room that still suffices is left,
which a segment tree over the possible amounts of room finds in logarithmic time.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files' vocabulary cuts text into pieces before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the library's pattern matching.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Tokens that a task gathers before it packs them, which bounds its memory.
BLOCK_TOKENS = 4_000_000

SCHEMA = (
    "sequence_id long, n_tokens int, doc_ids array<long>, pieces array<int>, "
    "cu_seqlens array<int>, input_ids binary, position_ids binary"
)


class Encoder:
    """Token ids of whole texts, under the merge ranks of a vocabulary."""

    def __init__(self, ranks: bytes, kind: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(a): int(b) for a, b in pairs}
        self.tokens = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.kind = kind

    @functools.cached_property
    def whole(self) -> tiktoken.Encoding:
        """Takes any text as one piece."""
        return tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        text, ids, at = text or "", [], 0
        for space in LONG_SPACE.finditer(text):
            # All of it is one piece, but for a last character that belongs to the following word.
            end = space.end() - (space.end() < len(text))
            ids += self.tokens.encode_ordinary(text[at : space.start()])
            ids += self.whole.encode_ordinary(text[space.start() : end])
            at = end
        ids += self.tokens.encode_ordinary(text[at:])
        ids.append(end_id)
        return np.fromiter(ids, self.kind, len(ids))


class Room:
    """Open sequences by the room left in them; a segment tree tells which amounts occur."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.size)]
        self.tree = bytearray(2 * self.size)

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        i = room + self.size
        while i and not self.tree[i]:
            self.tree[i] = 1
            i >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """The least room of at least ``need`` and a sequence that has it, which is removed."""
        i = need + self.size
        while not self.tree[i]:
            while i & 1:  # a right child: the next larger amounts lie beyond the parent
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.size:
            i = 2 * i if self.tree[2 * i] else 2 * i + 1
        room = i - self.size
        sequence = self.open[room].pop()
        while i and not (self.open[room] if i >= self.size else self.tree[2 * i] or self.tree[2 * i + 1]):
            self.tree[i] = 0
            i >>= 1
        return room, sequence


def best_fit(lengths: list[int], most: int) -> list[list[int]]:
    """Groups of positions in ``lengths`` whose sum is at most ``most``, by best-fit-decreasing."""
    rooms, groups = Room(most), []
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        room, group = rooms.take(lengths[k]) or (most, len(groups))
        if group == len(groups):
            groups.append([])
        groups[group].append(k)
        if room > lengths[k]:
            rooms.add(room - lengths[k], group)
    return groups


def pack_tokens(docs: DataFrame, ranks_path: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of exactly ``length`` token ids, a matrix when stacked, that hold every document once.

    * ``input_ids``: little-endian unsigned ids (16 bits if all ids fit, else 32), filled up with ``end_id``;
    * ``position_ids``: 32-bit positions, which start again at 0 with every piece and in the filling;
    * ``cu_seqlens``: where each piece starts, then where the last one ends (``n_tokens``);
    * ``doc_ids`` and ``pieces``: the document of each piece and the piece's number within it.

    A document is its text's tokens and ``end_id``. A null or empty text is ``end_id`` alone.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    ranks = Path(ranks_path).read_bytes()
    kind = "<u2" if max(ranks.count(b"\n"), end_id) < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def packed(parts: list[tuple], number: int) -> Iterator[tuple]:
        for group in best_fit([len(x[2]) for x in parts], length):
            ids = np.full(length, end_id, kind)
            at = np.cumsum([0, *(len(parts[k][2]) for k in group)])
            for k, start in zip(group, at[:-1], strict=True):
                ids[start : start + len(parts[k][2])] = parts[k][2]
            starts = np.repeat(at, np.diff([*at, length]))
            yield number, int(at[-1]), [parts[k][0] for k in group], [parts[k][1] for k in group], at.tolist(), ids.tobytes(), (np.arange(length) - starts).astype("<i4").tobytes()
            number += 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, kind)
        number, parts, gathered = TaskContext.get().partitionId() << 40, [], 0
        columns = ["sequence_id", "n_tokens", "doc_ids", "pieces", "cu_seqlens", "input_ids", "position_ids"]
        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]

        def rows() -> Iterator[pa.RecordBatch]:
            block = []
            for row in packed(parts, number):
                block.append(row)
                if len(block) == 250:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*block, strict=True), types, strict=True)], columns)
                    block = []
            if block:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*block, strict=True), types, strict=True)], columns)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py(), end_id)
                parts += [(doc, k, ids[i : i + length]) for k, i in enumerate(range(0, len(ids), length))]
                gathered += len(ids)
                if gathered >= BLOCK_TOKENS:
                    for out in rows():
                        number += out.num_rows
                        yield out
                    parts, gathered = [], 0
        yield from rows()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, SCHEMA)
