"""Sources and sinks: message-log topics, their Parquet stand-ins, and the raw text archive.

A topic is read either from Kafka (``kafka://host:port,host:port/topic``) or from a Parquet
table with the same seven columns, which can stand in for the topic as a batch or a stream.
The schema is always declared, never inferred.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schema import ARCHIVE_SCHEMA, WIRE_COLUMNS, WIRE_SCHEMA
from fleetpulse.sources.archive_folders import read_folders

KAFKA_PREFIX = "kafka://"
#: Log positions whose archive lines a backfill keeps together.
OFFSET_BLOCK = 100_000


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a directory (any file system)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists; an error if that is not possible."""
    fs, hpath = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path``; empty when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored Parquet table; without rows if nothing has been written yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _kafka_parts(source: str) -> tuple[str, str]:
    servers, _, topic = source[len(KAFKA_PREFIX) :].partition("/")
    return servers, topic


def read_topic(
    spark: SparkSession,
    source: str,
    stream: bool = False,
    batch_limit: int | str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Wire records of a topic, unchanged: key, value, topic, partition, offset, timestamp,
    timestampType.

    ``source`` is a Parquet table (file or directory) or ``kafka://servers/topic``. As a
    stream it starts from the earliest record on a first run and from the checkpoint after.
    ``batch_limit`` is the most that one micro-batch reads, in records of a Kafka topic or
    files of a table, so that a backlog is worked off in batches that fit the cluster. For a
    table it can also be a size, such as ``"128m"``; a table of many small files then takes no
    more batches than one of few large files.
    ``topic`` picks the rows of one topic from a table that may hold several.
    """
    if source.startswith(KAFKA_PREFIX):
        servers, topic = _kafka_parts(source)
        reader = spark.readStream if stream else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if stream and batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return reader.load().select(*WIRE_COLUMNS)
    wanted = F.lit(True) if topic is None else F.col("topic") == topic
    if not stream:
        return balance(spark.read.schema(WIRE_SCHEMA).parquet(source).select(*WIRE_COLUMNS)).where(wanted)
    return _stream_parquet(spark, source, WIRE_SCHEMA, batch_limit).select(*WIRE_COLUMNS).where(wanted)


def balance(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores when it yields fewer splits than there are.

    A large table always has more splits than the cluster has cores, and is left as is.
    A small table stored as one Parquet row group is read by a single task, which would
    then also do all of the JSON decoding; a round-robin repartition of its raw rows is
    far cheaper than that decode.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def file_limit(batch_limit: int | str) -> tuple[str, int]:
    """The option of a file stream that limits its batches to a number of files, or to a size in k, m or g."""
    if isinstance(batch_limit, int):
        return "maxFilesPerTrigger", batch_limit
    size = re.fullmatch(r"([1-9][0-9]*)([kmg])", batch_limit)
    if not size:
        raise ValueError(f"batch_limit {batch_limit!r} is neither a number of files nor a size such as '128m'")
    return "maxBytesPerTrigger", int(size[1]) << {"k": 10, "m": 20, "g": 30}[size[2]]


def _stream_parquet(spark: SparkSession, source: str, schema, batch_limit: int | str | None):
    reader = spark.readStream.schema(schema)
    if batch_limit:
        reader = reader.option(*file_limit(batch_limit))
    if is_file(spark, source):
        # A file stream watches a directory; a single-file table is watched through its
        # parent with a name filter. Each micro-batch of it is one split, so its rows are
        # spread over the cores before the per-record work.
        reader = reader.option("pathGlobFilter", posixpath.basename(source))
        rows = reader.parquet(posixpath.dirname(source))
        return rows.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(source)


def read_archive(spark: SparkSession, source: str, stream: bool = False) -> DataFrame:
    """Archive lines as stored: ``value`` (one text line) and ``bucket`` (its hourly folder).

    ``source`` is a Parquet table of lines, or an archive directory of text files under
    ``bucket=<yyyy-MM-dd--HH>`` folders as :func:`write_archive` leaves them, compacted or not.
    A stream follows only the files that :func:`write_archive` writes.
    """
    if is_file(spark, source) or source.endswith(".parquet"):
        if stream:
            return _stream_parquet(spark, source, ARCHIVE_SCHEMA, None)
        return balance(spark.read.schema(ARCHIVE_SCHEMA).parquet(source))
    if not stream:
        return read_folders(spark, source)
    return spark.readStream.format("text").load(source).select("value", F.col("bucket").cast("string"))


def write_messages(messages: DataFrame, sink: str, checkpoint: str | None = None, **trigger):
    """Publish ``(topic, key, value)`` messages.

    ``kafka://servers`` sends each row to the topic its ``topic`` column names (at least
    once). Any other sink is a Parquet directory partitioned by topic; with a checkpoint the
    file sink commits each batch once, so a restart neither loses nor repeats messages.
    Batch frames are appended; streaming frames start a query, which is returned.
    """
    if sink.startswith(KAFKA_PREFIX):
        servers, _ = _kafka_parts(sink)
        out = messages.select(
            "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
        )
        if out.isStreaming:
            return (
                out.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True}))
                .start()
            )
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        return None
    if messages.isStreaming:
        return (
            messages.writeStream.format("parquet")
            .partitionBy("topic")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start(sink)
        )
    messages.write.mode("append").partitionBy("topic").parquet(sink)
    return None


def write_archive(
    lines: DataFrame,
    root: str,
    checkpoint: str | None = None,
    interval: str = "15 minutes",
    max_records_per_file: int = 1_000_000,
    available_now: bool = False,
    cluster_buckets: bool = False,
):
    """Append archive lines as UTF-8 text under ``<root>/bucket=<yyyy-MM-dd--HH>``.

    ``lines`` has ``value`` (the line), ``bucket`` and ``offset``. A stream rolls files at
    most every ``interval`` and never writes more than ``max_records_per_file`` lines to
    one file.

    A live micro-batch covers minutes, so its rows fall in one or two buckets spread over
    all input partitions, and are written as they lie. A backfill batch covers many hours;
    ``cluster_buckets`` gathers it by bucket and block of offsets first, so each task writes
    few buckets while a bucket holding much of the data is still split across tasks.
    """
    if cluster_buckets:
        lines = lines.repartition("bucket", F.floor(F.col("offset") / OFFSET_BLOCK))
    if lines.isStreaming:
        trigger = {"availableNow": True} if available_now else {"processingTime": interval}
        return (
            lines.select("value", "bucket")
            .writeStream.format("text")
            .partitionBy("bucket")
            .option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", max_records_per_file)
            .trigger(**trigger)
            .start(root)
        )
    (
        lines.select("value", "bucket")
        .write.mode("append")
        .partitionBy("bucket")
        .option("maxRecordsPerFile", max_records_per_file)
        .text(root)
    )
    return None
