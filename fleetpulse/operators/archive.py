"""The raw data-lake archive: writing its lines, reading them back, replaying and auditing them.

A line is one JSON object ``{timestamp, topic, offset, key?, value?}``: the record time in
epoch milliseconds, its log position (without the partition number), the key as text when
there is one, and the payload object as received when the payload is an object. Records
with an empty, blank or literal-null payload are kept without ``value``; records with a null
value or any other payload are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.coerce import member_as_json, member_is_bare, member_is_structured
from fleetpulse.functions.timefmt import hour_bucket
from fleetpulse.operators.decode import SPACE, is_blank, is_one_object, parse_members, utf8_text

LINE_MEMBERS = ["timestamp", "topic", "offset", "key", "value"]


def archive_envelope(wire: DataFrame) -> DataFrame:
    """Archive rows of wire records: ts_ms, topic, offset, key, payload, bucket and ``line``.

    ``payload`` is the value text when it is one JSON object, else null; ``bucket`` is the
    record hour in the session time zone (UTC), so a replay files lines repeatably.
    """
    text = utf8_text(F.col("value"))
    staged = wire.select("*", text.alias("_text"))
    staged = staged.select("*", F.explode(F.array(is_one_object("_text"))).alias("_is_object"))
    is_object, blank = F.col("_is_object"), is_blank(F.col("_text"))
    kept = staged.where(F.col("value").isNotNull() & (is_object | blank))
    rows = kept.select(
        F.unix_millis("timestamp").alias("ts_ms"),
        "topic",
        "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.when(is_object, F.col("_text")).alias("payload"),
        hour_bucket(F.col("timestamp")).alias("bucket"),
    )
    return rows.withColumn("line", archive_line())


def archive_line() -> Column:
    """The stored JSON line of an archive row; the payload object is embedded as received."""
    head = F.to_json(
        F.struct(
            F.col("ts_ms").alias("timestamp"),
            F.col("topic"),
            F.col("offset"),
            F.col("key"),
        )
    )
    with_value = F.concat(
        head.substr(F.lit(1), F.length(head) - 1),
        F.lit(',"value":'),
        F.trim(F.translate("payload", "\t\r\n", "   ")),  # only between members can JSON hold line breaks
        F.lit("}"),
    )
    return F.when(F.col("payload").isNull(), head).otherwise(with_value)


def left_out(wire: DataFrame) -> DataFrame:
    """Records the archive leaves out: a null value, or a payload that is neither an
    object nor blank."""
    text = utf8_text(F.col("value"))
    staged = wire.select("*", text.alias("_text"))
    kept = is_one_object("_text") | is_blank(F.col("_text"))
    return staged.where(F.col("value").isNull() | ~kept).select(*wire.columns)


_TYPED_LINE = (
    "struct<`timestamp`: double, `offset`: bigint, `topic`: string, `key`: string, "
    "`value`: string, `_malformed`: string>"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse archive lines: adds ``line_status`` and the members of each line.

    ``line_status`` is ``empty`` (empty or white space), ``broken`` (not one JSON object),
    ``no_payload`` (an object without a ``value`` object) or ``ok``. Members: ``ts_ms``
    (null unless the member is a number), ``offset`` (null unless it is a whole number),
    ``topic`` (null unless it is a string), ``key`` and ``payload`` (the value as JSON text).

    The line is parsed once with numeric members typed. Only a line that parse rejects
    is parsed again with every member as text, to tell a torn line from an object whose
    timestamp or offset is not a number.
    """
    text = F.col("value")
    staged = lines.select(
        "*",
        F.explode(
            F.array(F.from_json(text, _TYPED_LINE, {"columnNameOfCorruptRecord": "_malformed"}))
        ).alias("_typed"),
    )
    typed = F.col("_typed")
    fits = typed.isNotNull() & typed["_malformed"].isNull()
    loose = parse_members(text, LINE_MEMBERS)
    one_object = is_one_object("value")

    def member(name: str):
        return F.when(fits, typed[name]).otherwise(F.when(one_object, loose[name]))

    reprinted = member("value")
    value_is_object = reprinted.startswith("{") & member_is_structured(text, "value", reprinted)
    # Lines store the payload as their last member. Its text as stored is kept when the
    # line has that shape, because re-printing it through the JSON writer would quote
    # non-numeric literals such as NaN. No brace may come before the member name, so the
    # match is the line's own top-level member. The match could run past the payload
    # object only across a closing brace followed by a comma; only for such text is the
    # line parsed again to confirm that ``value`` is its last member.
    stored = F.regexp_extract(text, r'^\s*\{[^{]*"value"\s*:\s*(\{.*\})\s*\}\s*$', 1)
    last_member = F.element_at(F.map_keys(F.from_json(text, "map<string, string>")), -1)
    stored_ok = (stored != "") & F.when(
        stored.rlike(r"\}\s*,"), F.coalesce(last_member == "value", F.lit(False))
    ).otherwise(F.lit(True))
    payload_text = F.when(value_is_object, F.when(stored_ok, stored).otherwise(reprinted)).otherwise(member_as_json(text, "value", reprinted))
    topic = member("topic")
    is_string = ~member_is_bare(text, "topic", topic) & ~member_is_structured(text, "topic", topic)
    status = (
        F.when(F.trim(text, F.lit(SPACE)) == "", F.lit("empty"))
        .when(~one_object, F.lit("broken"))
        .when(~F.coalesce(value_is_object, F.lit(False)), F.lit("no_payload"))
        .otherwise(F.lit("ok"))
    )
    numeric = one_object & typed.isNotNull()
    return staged.select(
        *lines.columns,
        F.inline(
            F.array(
                F.struct(
                    status.alias("line_status"),
                    F.when(numeric, typed["timestamp"]).cast("bigint").alias("ts_ms"),
                    F.when(is_string, topic).alias("topic"),
                    F.when(numeric, typed["offset"]).alias("offset"),
                    member("key").alias("key"),
                    payload_text.alias("payload"),
                )
            )
        ),
    )


def wire_lines(lines: DataFrame) -> DataFrame:
    """Archive lines that carry a record: an object with a numeric timestamp and offset and a
    topic. ``line`` is a digest of the text, by which callers remove lines written twice
    once they have dropped the columns they don't need."""
    parsed = parse_lines(lines.select("value")).withColumn("line", F.unhex(F.sha2("value", 256)))
    return parsed.where(
        F.col("line_status").isin("ok", "no_payload")
        & F.col("ts_ms").isNotNull()
        & F.col("offset").isNotNull()
        & F.col("topic").isNotNull()
    )


def archive_to_wire(lines: DataFrame) -> DataFrame:
    """Archive lines back as wire-like records: timestamp, topic, offset, key, payload.

    Identical line texts count once, whatever their folder."""
    return wire_lines(lines).drop("value").dropDuplicates(["line"]).select(
        F.timestamp_millis("ts_ms").alias("timestamp"), "topic", "offset", "key", "payload"
    )


def replay_records(lines: DataFrame) -> DataFrame:
    """Archived records with a payload object, shaped as wire records for the decoders:
    ``value`` holds the payload text, ``timestamp`` the record time. Lines written twice come
    twice, with the same digest in ``line``."""
    return (
        wire_lines(lines)
        .where(F.col("line_status") == "ok")
        .select(
            F.col("payload").alias("value"),
            F.timestamp_millis("ts_ms").alias("timestamp"),
            "offset",
            "topic",
            F.lit(None).cast("int").alias("partition"),
            F.col("key").cast("binary").alias("key"),
            "line",
        )
    )


def file_by_record_time(lines: DataFrame) -> DataFrame:
    """Lines that are objects with a numeric timestamp, with ``bucket`` as the hour of that time
    (yyyy-MM-dd--HH, UTC). Texts and other columns stay unchanged."""
    parsed = parse_lines(lines).where(F.col("line_status").isin("ok", "no_payload") & F.col("ts_ms").isNotNull())
    others = [c for c in lines.columns if c not in ("value", "bucket")]
    return parsed.select("value", hour_bucket(F.timestamp_millis("ts_ms")).alias("bucket"), *others)


def rebucket_by_record_time(lines: DataFrame) -> DataFrame:
    """Distinct line texts filed by :func:`file_by_record_time`."""
    return file_by_record_time(lines.select("value").dropDuplicates(["value"]))


def reject_report(lines: DataFrame) -> DataFrame:
    """Per archive folder: lines, empty, broken, no_payload and duplicate lines."""
    parsed = parse_lines(lines)
    return parsed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_status") == "empty").alias("empty"),
        F.count_if(F.col("line_status") == "broken").alias("broken"),
        F.count_if(F.col("line_status") == "no_payload").alias("no_payload"),
        (F.count(F.lit(1)) - F.count_distinct(F.sha2("value", 256))).alias("duplicates"),
    )


__all__ = [
    "left_out",
    "archive_envelope",
    "archive_line",
    "archive_to_wire",
    "parse_lines",
    "file_by_record_time",
    "rebucket_by_record_time",
    "reject_report",
    "replay_records",
    "wire_lines",
]
