"""The folders that make up a text archive, replaced in one step.

Streams append text files under ``<root>/bucket=<hour>``. A compaction writes new folders next to
them and then adds a listing, ``<root>/_compacted/listing-<n>.json``, which names them and the
files that they replace. Readers follow the newest listing, so they see the archive as it was
before or after, never a mix, and a run that fails before its listing changes nothing. Files that
arrive later under the old folders still count. Replaced files stay until someone removes them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACTED = "_compacted"


def _names(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names in a folder, and whether each is a folder; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return {s.getPath().getName(): s.isDirectory() for s in fs.listStatus(folder)} if fs.exists(folder) else {}


def newest_listing(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the newest listing: ``folders`` and ``replaced`` files by bucket."""
    found = [int(m[1]) for name in _names(spark, f"{root}/{COMPACTED}") if (m := re.fullmatch(r"listing-(\d+)\.json", name))]
    if not found:
        return 0, {"folders": {}, "replaced": {}}
    text = spark.read.text(f"{root}/{COMPACTED}/listing-{max(found)}.json", wholetext=True).first()[0]
    return max(found), json.loads(text)


def publish_listing(spark: SparkSession, root: str, number: int, listing: dict) -> None:
    """Make ``listing`` the newest one. Fails if another run has taken its number."""
    jvm, folder = spark._jvm, f"{root}/{COMPACTED}"
    draft, final = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}") for name in (f"draft-{uuid.uuid4().hex}", f"listing-{number}.json"))
    conf = spark._jsc.hadoopConfiguration()
    out = draft.getFileSystem(conf).create(draft, False)
    out.write(bytearray(json.dumps(listing, sort_keys=True).encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), conf).rename(draft, final, options)


def live_buckets(spark: SparkSession, root: str) -> list[str]:
    """Buckets that streams have written to."""
    return [name.removeprefix("bucket=") for name in _names(spark, root) if name.startswith("bucket=")]


def live_files(spark: SparkSession, root: str, bucket: str) -> list[str]:
    """Files that streams have written for a bucket."""
    return sorted(name for name, folder in _names(spark, f"{root}/bucket={bucket}").items() if not folder and name[0] not in "_.")


def read_folders(spark: SparkSession, root: str, wanted: Callable[[str], bool] = lambda bucket: True) -> DataFrame:
    """Lines (value, bucket) of the archive's present folders whose bucket is ``wanted``."""
    listing = newest_listing(spark, root)[1]
    paths = [f"{root}/{folder}" for bucket, folders in listing["folders"].items() if wanted(bucket) for folder in folders]
    for bucket in live_buckets(spark, root):
        if wanted(bucket) and bucket in listing["replaced"]:
            paths += [f"{root}/bucket={bucket}/{name}" for name in live_files(spark, root, bucket) if name not in listing["replaced"][bucket]]
        elif wanted(bucket):
            paths.append(f"{root}/bucket={bucket}")
    if not paths:
        return spark.createDataFrame([], "value string, bucket string")
    lines = spark.read.option("recursiveFileLookup", True).text(paths)
    return lines.select("value", F.regexp_extract("_metadata.file_path", "/bucket=([^/]+)/[^/]+$", 1).alias("bucket"))
