"""Jobs over the raw data-lake archive: replay, compaction, audit and charts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import utc_day_start
from fleetpulse.operators import archive as lake
from fleetpulse.operators.alerts import with_driver_alerts
from fleetpulse.operators.charts import time_series
from fleetpulse.operators.decode import decoded
from fleetpulse.operators.extract import extract_inputs, with_extract
from fleetpulse.operators.recommendations import with_recommendations
from fleetpulse.plans.jobs import car_feed
from fleetpulse.schema import (
    ALERT_COLUMNS,
    ALERT_INPUTS,
    EXTRACT_FIELDS,
    RECOMMENDATION_COLUMNS,
    RECOMMENDATION_INPUTS,
)
from fleetpulse.session import stored, table
from fleetpulse.sources.archive_folders import COMPACTED, live_buckets, live_files, newest_listing, publish_listing, read_folders
from fleetpulse.sources.topic import read_archive


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, table(tables_dir, "raw_archive"))


def telemetry_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows of every car-topic record with an object or blank payload."""
    return lake.archive_envelope(car_feed(spark, tables_dir)).select(
        "ts_ms", "topic", "offset", "key", "payload", "bucket"
    )


def archive_to_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct archive lines back as records: timestamp, topic, offset, key, payload."""
    return lake.archive_to_wire(raw_archive(spark, tables_dir))


def _replayed(spark: SparkSession, tables_dir: str, names: list[str] | None) -> DataFrame:
    """Decoded archive records, each line text once; only typed fields are shuffled for that."""
    rows = decoded(lake.replay_records(raw_archive(spark, tables_dir)), names)
    return rows.drop("value", "key", "topic", "status").dropDuplicates(["line"]).drop("line")


def archive_replay_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver warnings for a past period, replayed from the archive."""
    rows = with_driver_alerts(_replayed(spark, tables_dir, ["id", *ALERT_INPUTS]))
    return rows.select(F.col("timestamp").alias("ts"), "offset", "id", *ALERT_COLUMNS)


def archive_replay_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eu extract for a past period, replayed from the archive."""
    rows = with_extract(_replayed(spark, tables_dir, extract_inputs("eu")), "eu")
    return rows.select(F.col("timestamp").alias("ts"), "offset", "id", *EXTRACT_FIELDS[:-1])


def archive_replay_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle recommendations for a past period, replayed from the archive."""
    rows = with_recommendations(_replayed(spark, tables_dir, ["id", *RECOMMENDATION_INPUTS]))
    return rows.select(F.col("timestamp").alias("ts"), "offset", "id", *RECOMMENDATION_COLUMNS)


def archive_rebucket_by_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct archive lines filed under the hour of their record time."""
    return lake.rebucket_by_record_time(raw_archive(spark, tables_dir))


def archive_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive folder: empty, torn, payload-less and duplicated lines."""
    return lake.reject_report(raw_archive(spark, tables_dir))


def archive_daily_records_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line chart of archived records per day of record time."""
    rows = lake.archive_to_wire(raw_archive(spark, tables_dir))
    return time_series(
        rows,
        utc_day_start(F.col("timestamp")),
        F.count(F.lit(1)),
        "Archived records per day",
        "time",
        "records",
    )


def compact_archive(spark: SparkSession, root: str, first_bucket: str | None = None, last_bucket: str | None = None) -> DataFrame:
    """Compact the folders of a text archive from ``first_bucket`` to ``last_bucket``, in one step.

    Each distinct line that is a record with a time goes, once and unchanged, to the folder of
    that hour. Other lines of the range leave the archive. Lines whose hour is outside the range
    join the lines there, unless the same text is present. Folders that would stay the same are
    not written again. ``None`` leaves an end of the range open.

    Returns one row per folder that kept a line: bucket, lines and bytes it holds now, and
    moved, the lines that came from other folders. See :mod:`fleetpulse.sources.archive_folders`
    for how readers see the change.
    """
    inside = lambda bucket: (first_bucket or "") <= bucket and (last_bucket is None or bucket <= last_bucket)
    number, listing = newest_listing(spark, root)
    live = {name: live_files(spark, root, name) for name in live_buckets(spark, root) if inside(name)}
    size = [F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes")]
    by_bucket = lambda df, *more: {r.bucket: r for r in df.groupBy("bucket").agg(*size, *more).collect()}

    old = read_folders(spark, root, inside)
    filed = lake.file_by_record_time(old.withColumnRenamed("bucket", "old")).groupBy("bucket", "value")
    kept = filed.agg(F.max((F.col("old") == F.col("bucket")).cast("int")).alias("held")).transform(stored)
    before, after = by_bucket(old), by_bucket(kept, F.sum("held").alias("held"))
    outside = [b for b in after if not inside(b)]
    there = read_folders(spark, root, set(outside).__contains__)
    new = kept.where(F.col("bucket").isin(outside)).join(there, ["bucket", "value"], "left_anti").transform(stored)
    there, added = by_bucket(there), by_bucket(new)

    same = lambda b: b in before and b in after and before[b].lines == after[b].lines == after[b].held
    changed = [b for b in {*before, *after} if inside(b) and not same(b)]
    if changed or added:
        run = f"{COMPACTED}/run-{uuid.uuid4().hex}"
        lines = kept.where(F.col("bucket").isin(changed)).select("value", "bucket").union(new.select("value", "bucket"))
        # Small buckets stay together in one task; one that holds much of the archive is split.
        lines.repartitionByRange("bucket", F.xxhash64("value")).write.partitionBy("bucket").text(f"{root}/{run}")
        for bucket in changed:
            listing["folders"][bucket] = [f"{run}/bucket={bucket}"] if bucket in after else []
            listing["replaced"][bucket] = live.get(bucket, [])
        for bucket in added:
            listing["folders"].setdefault(bucket, []).append(f"{run}/bucket={bucket}")
        publish_listing(spark, root, number + 1, listing)

    rows = []
    for bucket, r in after.items():
        if inside(bucket):
            rows.append((bucket, r.lines, r.bytes, r.lines - r.held))
        else:
            parts = [x[bucket] for x in (there, added) if bucket in x]
            rows.append((bucket, sum(x.lines for x in parts), sum(x.bytes for x in parts), added[bucket].lines if bucket in added else 0))
    return spark.createDataFrame(sorted(rows), "bucket string, lines long, bytes long, moved long")
