"""Score text quality by which labelled examples help to compress it.

Two zstandard dictionaries are built, from good and from bad text. A document's feature is the
difference of its compressed sizes under both, per byte. A rising curve, fitted to
other labelled documents, turns it into a probability. Texts are compressed in small pieces, so that
a long text leans on the dictionaries to its end and not on its own beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.common import small_batches
from fleetpulse.llm.labelled import fit_monotone, sample

#: How a trained dictionary begins.
DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
#: Bytes compressed at once.
PIECE = 1024
LEVEL = 1
#: Bytes added to a text's length, so that very short texts stay near the middle.
SHORT = 30


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    #: Points of the curve that turns the feature into a probability.
    features: tuple[float, ...] = (0.0,)
    chances: tuple[float, ...] = (0.5,)


def dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(pieces)[:size].ljust(8)


class Advantage:
    """How many bytes the good dictionary saves over the bad one, per byte of text."""

    def __init__(self, model: QualityModel):
        self.compressors = []
        for content in (model.good, model.bad):
            trained = content.startswith(DICTIONARY_MAGIC)
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False))

    def __call__(self, text: str | None) -> float:
        data = (text or "").encode("utf-8", "replace")
        good, bad = (sum(len(c.compress(data[i : i + PIECE])) for i in range(0, len(data), PIECE)) for c in self.compressors)
        return (bad - good) / (len(data) + SHORT)


def advantages(docs: DataFrame, model: QualityModel, kind: str) -> DataFrame:
    """``docs`` (id, text) as id and score: the model's probability of being good, or its feature."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        advantage = Advantage(model)
        for batch in small_batches(batches):
            x = np.array([advantage(t.as_py()) for t in batch.column(1)], float)
            p = np.interp(x, model.features, model.chances) if kind == "score" else x
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], ["id", "score"])

    return docs.select("id", "text").mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, score double")


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_label: int = 4000, dictionary_bytes: int = 262_144, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Learn from at most ``per_label`` labelled documents each of label 1 (good) and 0 (bad).

    Half of them give the dictionaries, eight evenly spaced pieces each; the others, scored
    whole, give the calibration. Without labels the model gives every text one half.
    """
    drawn = sample(docs, labels, per_label, id_col, text_col, label_col)
    spread = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substring(F.col("text"), F.floor(F.length("text") * i / 8).cast("int") + 1, F.lit(PIECE // 2)))
    to_build = F.pmod("draw", F.lit(2)) == 0
    pieces = drawn.where(to_build).select("label", F.explode(F.array_distinct(spread)).alias("piece")).orderBy(F.xxhash64("piece")).collect()
    by_label = {x: [r.piece.encode("utf-8", "replace") for r in pieces if r.label == x and r.piece] for x in (0, 1)}
    model = QualityModel(*(dictionary(by_label[x], dictionary_bytes) for x in (1, 0)))
    rest = drawn.where(~to_build)
    features = advantages(rest.select(F.struct("id", "label").alias("id"), "text"), model, "feature").select("id.label", "score").toPandas()
    at, chance = fit_monotone(features["score"].to_numpy(float), features["label"].to_numpy(float))
    return QualityModel(model.good, model.bad, tuple(at.tolist()), tuple(chance.tolist()))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and score (0 to 1, higher is better) for every row; null texts count as empty.

    Whole texts are read. Repeated rows are scored one by one, and other columns are ignored.
    """
    return advantages(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), model, "score").withColumnRenamed("id", id_col)
