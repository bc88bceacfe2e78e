"""Decode wire records into typed telemetry rows.

One ``from_json`` per record parses the payload members as text plus a corrupt-record
column, so the whole decode is a single narrow projection with no shuffle.
Every record gets a ``status``:

* ``null_value`` - the value bytes are null;
* ``not_object`` - the value, read as UTF-8 with invalid bytes replaced, is not one JSON
  object (empty, blank, the literal null, an array, a scalar, torn or trailing text);
* ``no_id`` - an object without a non-null scalar ``id``;
* ``ok`` - decodes; the typed fields follow.

Typed fields are null when missing, null or not coercible, so each branch states its own
required fields and drops only its own invalid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.coerce import flag_sql, float32_sql, text_sql
from fleetpulse.schema import FLAG, FLOAT, PAYLOAD_FIELDS, PAYLOAD_NAMES, TEXT

MALFORMED = "_malformed"

STATUS_NULL = "null_value"
STATUS_NOT_OBJECT = "not_object"
STATUS_NO_ID = "no_id"
STATUS_OK = "ok"

_SQL_COERCE = {TEXT: text_sql, FLOAT: float32_sql, FLAG: flag_sql}


def member_struct_ddl(names: list[str]) -> str:
    """DDL of a struct reading the named members as text, plus the corrupt-record column."""
    members = "".join(f"`{n}`: string, " for n in names)
    return f"struct<{members}`{MALFORMED}`: string>"


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text with invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_members(text: Column, names: list[str]) -> Column:
    """Parse JSON text into a struct of members as text (repeated members: last wins)."""
    return F.from_json(text, member_struct_ddl(names), {"columnNameOfCorruptRecord": MALFORMED})


#: JSON's white space.
SPACE = " \t\r\n"


def wrapped_sql(text: str, names: list[str]) -> str:
    """SQL that parses ``text`` as the only element of a list within a larger object.

    Text after the first object makes the whole invalid or the list longer, and a text that
    closes the larger object early hides its last member ``_closed``. A parse of the text
    alone would ignore what follows.
    """
    members = ", ".join(f"`{n}`: string" for n in names or ["id"])
    ddl = f"struct<_payload: array<struct<{members}>>, _closed: int, `{MALFORMED}`: string>".replace("'", "\\'")
    options = f"map('columnNameOfCorruptRecord', '{MALFORMED}', 'allowSingleQuotes', 'false')"
    return f"""from_json(concat('{{"_payload":[', {text}, '],"_closed":1}}'), '{ddl}', {options})"""


def one_object_sql(parsed: str, text: str) -> str:
    """Whether ``text``, parsed as ``parsed`` (see :func:`wrapped_sql`), is exactly one JSON object.

    A text that closes the list and opens another one could pass that parse. It has a bracket
    after its first closing brace; only such texts are parsed again, as a plain member.
    """
    member = f"""from_json(concat('{{"_payload":', {text}, '}}'), 'struct<_payload: map<string, string>, `{MALFORMED}`: string>', map('columnNameOfCorruptRecord', '{MALFORMED}'))"""
    plain = f"element_at(transform(array({member}), m -> m.`{MALFORMED}` IS NULL AND m._payload IS NOT NULL), 1)"
    listed = f"{parsed}.`{MALFORMED}` IS NULL AND size({parsed}._payload) = 1 AND get({parsed}._payload, 0) IS NOT NULL AND {parsed}._closed = 1"
    return f"coalesce({listed} AND CASE WHEN locate(']', {text}, locate('}}', {text}) + 1) > 0 THEN {plain} ELSE true END, false)"


def is_one_object(text: str) -> Column:
    """True when a text column is exactly one JSON object, allowing surrounding white space."""
    return F.expr(f"element_at(transform(array({wrapped_sql(text, [])}), p -> {one_object_sql('p', text)}), 1)")


def is_blank(text: Column) -> Column:
    """True for text of white space alone, or the literal null."""
    return F.trim(text, F.lit(SPACE)).isin("", "null")


def parse_telemetry(wire: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add ``status`` and the typed payload fields to wire records.

    All wire columns are kept, so callers can still reach key, value and log position.
    ``names`` restricts the typed fields (``id`` is always read); the parse happens once per
    record. The parsed struct is produced by a generator so that filters on typed fields are
    not pushed below it, which would repeat the JSON parse once per predicate. The typed
    fields also come out of a generator, so branch filters test computed columns instead of
    re-evaluating every coercion.
    """
    wanted = list(PAYLOAD_NAMES if names is None else dict.fromkeys(["id", *names]))
    kinds = dict(PAYLOAD_FIELDS)
    keep = [f"`{c}`" for c in wire.columns]
    staged = wire.selectExpr(*keep, "make_valid_utf8(CAST(`value` AS STRING)) AS _text")
    staged = staged.selectExpr(*keep, "_text", f"explode(array({wrapped_sql('_text', wanted)})) AS _parsed")
    typed = {
        n: _SQL_COERCE[kinds[n]](f"get(_parsed._payload, 0).`{n}`", "_text", n) for n in wanted
    }
    status = (
        f"CASE WHEN `value` IS NULL THEN '{STATUS_NULL}' "
        f"WHEN NOT {one_object_sql('_parsed', '_text')} THEN '{STATUS_NOT_OBJECT}' "
        f"WHEN {typed['id']} IS NULL THEN '{STATUS_NO_ID}' ELSE '{STATUS_OK}' END"
    )
    fields = ", ".join([f"{status} AS status", *[f"{typed[n]} AS `{n}`" for n in wanted]])
    return staged.selectExpr(*keep, f"inline(array(struct({fields})))")


def decoded(wire: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Records that decode: an object with a non-null scalar id, with its typed fields."""
    return parse_telemetry(wire, names).where(F.col("status") == STATUS_OK)


def decode_telemetry(wire: DataFrame) -> DataFrame:
    """Typed telemetry rows with their log position; undecodable records are dropped.

    Columns: partition, offset, timestamp, id and the 29 other payload fields under their
    wire names. The message key is ignored: the payload id names the vehicle.
    """
    return decoded(wire).select("partition", "offset", "timestamp", *PAYLOAD_NAMES)


def all_valid(columns: list[str]) -> Column:
    """True when every listed typed field is present and coercible."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_fields(df: DataFrame, fields: list[str], on_invalid: str = "drop") -> DataFrame:
    """Keep the records whose listed fields are all present and coercible.

    ``on_invalid="drop"`` leaves the others out (they can still feed other branches);
    ``"fail"`` stops the job at the first such record instead, naming its position.
    Fields are checked before any rule runs, because ``true OR NULL`` would otherwise fire
    on an incomplete record.
    """
    valid = all_valid(fields)
    if on_invalid == "drop":
        return df.where(valid)
    if on_invalid != "fail":
        raise ValueError("on_invalid must be 'drop' or 'fail'")
    position = F.concat_ws(
        " ",
        F.lit("record lacks a required field among " + ", ".join(fields) + ": partition"),
        F.col("partition").cast("string"),
        F.lit("offset"),
        F.col("offset").cast("string"),
    )
    return df.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(position)))


def quarantine(wire: DataFrame) -> DataFrame:
    """Records that do not decode, with the reason, key and value bytes kept unchanged."""
    return (
        parse_telemetry(wire, [])
        .where(F.col("status") != STATUS_OK)
        .select(
            F.col("status").alias("reason"),
            "partition",
            "offset",
            "timestamp",
            "key",
            "value",
        )
    )
