"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root, scratch_dir

#: A word is a run of characters other than space and the control characters tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def cut(df: DataFrame) -> DataFrame:
    """The rows, stored once in the shared checkpoint folder, so later steps don't recompute them."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def cut_to_table(df: DataFrame) -> DataFrame:
    """Like :func:`cut`, as a compressed table, which is many times smaller for long frames of numbers."""
    folder = scratch_dir(df.sparkSession, "step")
    # Small row groups, since a task holds one in memory while it writes.
    df.write.option("parquet.block.size", 16 << 20).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a number of its own for every row, which stays the same however often it is read.

    Rows of a stored table are numbered by their file and place in it, which needs no copy;
    any other frame is stored first.
    """
    if df._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        return cut(df.withColumn(column, F.monotonically_increasing_id()))
    file, place, number = (free_name(df, name) for name in ("_file", "_place", "_number"))
    placed = df.select("*", df.metadataColumn("_metadata")["file_path"].alias(file), df.metadataColumn("_metadata")["row_index"].alias(place))
    files = sorted(r[0] for r in placed.select(file).distinct().collect())
    numbers = df.sparkSession.createDataFrame(list(enumerate(files)), f"{number} long, {file} string")
    row = F.shiftleft(number, 40) + F.col(place)
    return placed.join(F.broadcast(numbers), file).select(*(df[c] for c in df.columns), row.alias(column))


def n_words(text: str) -> Column:
    """Number of words of a text column; null counts as empty."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at once, so that a task holds the Python form of few texts."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


@contextmanager
def batches_of_few_mb(spark: SparkSession) -> Iterator[None]:
    """What runs inside hands texts to Python in batches of 2 MB, where Spark's own limit is 10,000 rows or 64 MB.

    A batch takes several times its size, in Spark's process and in the Python one, and neither
    gives all of it back. Frames that run later are not affected.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "2m")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(limit)
        else:
            spark.conf.set(limit, before)


def sized(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df``, a stored frame of a few numbers per row, marked for broadcast if it has at most ``most`` rows.

    That is a few dozen MB. Wide tables joined with it then stay where they are; a larger one
    is joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def keep_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in ``ids``, a stored frame of that column alone."""
    return df.join(sized(ids), column, "left_semi")


def drop_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is null or doesn't occur in ``ids``, a frame of that column alone."""
    return df.join(sized(cut(ids.distinct())), column, "left_anti").select(df.columns)
