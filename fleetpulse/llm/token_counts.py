"""Count the tokens of whole texts without encoding most of them.

A vocabulary string that the tokenizer turns into a single token needs no merging wherever a
text holds exactly that piece. Which strings these are is proven once, on the driver, by
encoding every vocabulary string alone. Tasks then count such pieces directly and run the
merge rules only for other pieces, once for each distinct one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct space-separated chunks that a task remembers before it starts afresh.
REMEMBERED = 500_000


def whole_tokens(tokenizer: Tokenizer, suffix: str = "</w>") -> frozenset[str]:
    """Pieces that the model encodes as exactly one token, of a vocabulary that marks word ends."""
    ends = (x.removesuffix(suffix) for x in tokenizer.get_vocab(with_added_tokens=False) if x.endswith(suffix))
    return frozenset(x for x in ends if x and len(tokenizer.model.tokenize(x)) == 1)


class ChunkCounts(dict):
    """Tokens of a chunk of text that holds no space or line feed, worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole = tokenizer, whole

    def __missing__(self, chunk: str) -> int:
        t = self.tokenizer
        normal = t.normalizer.normalize_str(chunk) if t.normalizer else chunk
        n = sum(1 if x in self.whole else len(t.model.tokenize(x)) for x, _ in t.pre_tokenizer.pre_tokenize_str(normal))
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = n
        return n


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    ``tokenizer_path`` names a tokenizers file whose pieces never span white space and whose
    vocabulary marks word ends; only the driver reads it. Strings of special tokens in a text
    count as that one token, as the library treats them. Null and empty texts have no tokens.
    Repeated rows are counted one by one, and other columns are ignored.
    """
    source = Path(tokenizer_path).read_text()
    tokenizer = Tokenizer.from_str(source)
    shared = docs.sparkSession.sparkContext.broadcast((source, whole_tokens(tokenizer)))
    special = sorted((x.content for x in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    split = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, whole = shared.value
        of_chunk = ChunkCounts(Tokenizer.from_str(source), whole)
        for batch in batches:
            counts = []
            for text in batch.column(1).to_pylist():
                parts = split.split(text) if text else []
                n = max(0, len(parts) - 1)
                for part in parts:
                    n += sum(map(of_chunk.__getitem__, part.replace("\n", " ").split(" ")))
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), size.alias("n_bytes")).mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
