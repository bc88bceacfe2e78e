"""Column functions that read typed values out of parsed JSON members.

Payload members are parsed as text (the JSON parser's fast path): strings unquoted, numbers
and booleans as written, objects and arrays as their JSON text. Only a member whose text
starts with a brace or bracket is ambiguous - an object, or a string that starts that way -
and only for those rare rows is the member parsed again to learn its JSON type. Everything
is a built-in expression and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def member_is_structured(text: Column, name: str, member: Column) -> Column:
    """True when member ``name`` of the JSON object ``text`` is an object or an array.

    ``member`` is that member parsed to text; the object is parsed again, as a map or a
    list, only for rows whose member text starts with a brace or bracket.
    """
    as_object = F.from_json(text, f"struct<`{name}`: map<string, string>>")[name]
    as_array = F.from_json(text, f"struct<`{name}`: array<string>>")[name]
    return (
        F.when(member.startswith("{"), as_object.isNotNull())
        .when(member.startswith("["), as_array.isNotNull())
        .otherwise(F.lit(False))
    )


def member_is_bare(text: Column, name: str, member: Column) -> Column:
    """True when member ``name`` of the JSON object ``text`` is a number, true or false, not a string.

    ``member`` is that member parsed to text; the object is parsed again only if it looks like one."""
    read = lambda kind: F.from_json(text, f"struct<`{name}`: {kind}>")[name].isNotNull()
    return (
        F.when(member.rlike(r"^-?[0-9]"), read("double"))
        .when(member.isin("true", "false"), read("boolean"))
        .otherwise(F.lit(False))
    )


def member_as_json(text: Column, name: str, member: Column) -> Column:
    """A member parsed to text, as JSON text again: strings get their quotes back."""
    quoted = F.to_json(F.array(member))
    kept = member_is_structured(text, name, member) | member_is_bare(text, name, member)
    return F.when(member.isNull() | kept, member).otherwise(F.substring(quoted, F.lit(2), F.length(quoted) - 2))


def finite(c: Column) -> Column:
    """True when a float is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def greater(c: Column, bound: float) -> Column:
    """Strict ``c > bound`` in which NaN compares false (Spark orders NaN above all)."""
    return (c > F.lit(bound).cast("float")) & ~F.isnan(c)


def less(c: Column, bound: float) -> Column:
    """Strict ``c < bound`` in which NaN compares false."""
    return (c < F.lit(bound).cast("float")) & ~F.isnan(c)


# The coercions are built as SQL text: the decode needs dozens of them per query, and as
# text they reach the JVM in one call per projection instead of one call per operator.


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def structured_sql(text: str, name: str, member: str) -> str:
    """SQL: member ``name`` of the JSON object in column ``text`` is an object or array."""
    as_object = f"from_json({text}, {_sql_str(f'struct<`{name}`: map<string, string>>')}).`{name}`"
    as_array = f"from_json({text}, {_sql_str(f'struct<`{name}`: array<string>>')}).`{name}`"
    return (
        f"(CASE WHEN startswith({member}, '{{') THEN {as_object} IS NOT NULL "
        f"WHEN startswith({member}, '[') THEN {as_array} IS NOT NULL ELSE false END)"
    )


def scalar_sql(member: str, text: str, name: str) -> str:
    """SQL: the member is a present, non-null string, number or boolean."""
    looks = f"(startswith({member}, '{{') OR startswith({member}, '['))"
    return (
        f"({member} IS NOT NULL AND (CASE WHEN {looks} "
        f"THEN NOT {structured_sql(text, name, member)} ELSE true END))"
    )


def text_sql(member: str, text: str, name: str) -> str:
    """SQL: exact text of a scalar member (strings unquoted, numbers and booleans as
    written); null for a missing, null, object or array member."""
    return f"(CASE WHEN {scalar_sql(member, text, name)} THEN {member} END)"


def flag_sql(member: str, text: str, name: str) -> str:
    """SQL: boolean from any scalar member, true only for JSON true or the text 'true' in
    any letter case; null for a missing, null, object or array member."""
    return f"(CASE WHEN {scalar_sql(member, text, name)} THEN lower({member}) = 'true' END)"


def float32_sql(member: str, text: str | None = None, name: str | None = None) -> str:
    """SQL: 32-bit float from a JSON number or a string holding one, null otherwise.

    NaN and infinities are kept, bare or quoted (the parser hands back the bare literals in
    quotes); a number beyond the float range becomes infinity; booleans, objects and arrays
    give null."""
    quoted = f"(startswith({member}, '\"') AND endswith({member}, '\"') AND length({member}) >= 2)"
    bare = f"(CASE WHEN {quoted} THEN substr({member}, 2, length({member}) - 2) ELSE {member} END)"
    return f"try_cast({bare} AS FLOAT)"
