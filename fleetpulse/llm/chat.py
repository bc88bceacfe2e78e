"""Format conversations as training windows of a bounded number of tokens.

A turn reads ``### role: text</turn>`` and a line feed. Within roles and texts a backslash
breaks up any string that marks turns, so the form can be read back exactly. Prefix sums of the
turns' tokens cut a conversation into spans of whole turns. Each window holds the system turn,
as many of the latest earlier turns as the history budget allows, and one span of new turns.
Only new assistant texts are marked for the loss, so each is a target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BETWEEN, END = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    """Double backslashes, and put one inside every string that marks turns."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(out, F.lit("### "), F.lit("#\\## ")), F.lit("</turn>"), F.lit("<\\/turn>"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(": "), F.lit(":\\ "))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    tokens: Column | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per window: the id, window (0, 1, ...), text, repeated_chars, loss and n_tokens.

    ``repeated_chars`` is the length of the part that earlier windows hold too. ``loss`` lists
    start and length, in characters of ``text``, of the new assistant texts. ``tokens`` gives
    the tokens of a formatted turn. By default every byte counts as one, the most that a
    byte-level vocabulary can need, so no text in any script exceeds the budget.

    A window stays within ``budget``, unless a single turn is longer: turns are never cut. One
    that is longer than half the room for new turns gets a window of its own. A leading system turn longer than a
    quarter of the budget is not repeated. Null texts and roles count as empty. Turns come in
    the order of turn, role and text, nulls first; repeated rows stay. Other columns are ignored.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        (F.lit(None).cast("long") if tokens is None else tokens).alias("cost"),
    )
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit(BETWEEN))
    line = F.concat(head, escape(F.col("text")), F.lit(END))
    if tokens is None:
        rows = rows.withColumn("cost", F.octet_length(line).cast("long"))
    rows = rows.select(
        "id", "role", "cost", F.length(head).alias("head"), line.alias("line"),
        F.row_number().over(order).alias("place"), (F.sum("cost").over(running) - F.col("cost")).alias("before"),
    )
    by_place = Window.partitionBy("id").orderBy("place")
    first = F.first(F.struct("role", "cost", "line")).over(by_place)
    kept = (first["role"] == "system") & (first["cost"] <= budget // 4)
    rows = rows.withColumn("system", F.when(kept, first))
    room = F.lit(budget - history) - F.coalesce(F.col("system.cost"), F.lit(0))
    alone = F.col("cost") > room / 2
    rows = rows.withColumn("alone", alone).withColumn("stretch", F.floor(F.col("before") / (room / 2)))
    new = F.col("alone") | F.lag("alone", 1, True).over(by_place) | (F.col("stretch") != F.lag("stretch").over(by_place))
    rows = rows.withColumn("window", F.sum(new.cast("int")).over(by_place.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    # The turns that began at most `history` tokens before this one, without the system turn.
    recent = Window.partitionBy("id").orderBy("before").rangeBetween(-history, -1)
    earlier = F.collect_list(F.when(F.col("system").isNull() | (F.col("place") > 1), F.struct("place", "line", "cost"))).over(recent)
    starts = F.col("place") == F.min("place").over(Window.partitionBy("id", "window"))
    rows = rows.withColumn("earlier", F.when(starts & (F.col("window") > 0), earlier))

    turn = F.struct("place", "line", "head", (F.col("role") == "assistant").alias("target"), "cost")
    windows = rows.groupBy("id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("new"), F.first("earlier", True).alias("earlier"), F.first("system", True).alias("system")
    )
    total = lambda column: F.aggregate(F.transform(column, lambda x: x["cost"]), F.lit(0).cast("long"), lambda a, b: a + b)
    # A long turn leaves less room for what is repeated, or none.
    windows = windows.withColumn("system", F.when(total("new") + F.col("system.cost") <= budget, F.col("system")))
    with_system = total("new") + F.coalesce(F.col("system.cost"), F.lit(0))
    windows = windows.withColumn("earlier", F.when(with_system + total("earlier") <= budget, F.col("earlier")))
    repeated = F.when(
        F.col("window") > 0,
        F.concat(F.coalesce("system.line", F.lit("")), F.coalesce(F.array_join(F.transform(F.array_sort("earlier"), lambda x: x["line"]), ""), F.lit(""))),
    ).otherwise(F.lit(""))
    windows = windows.withColumn("repeated", repeated)
    lengths = F.transform("new", lambda x: F.length(x["line"]))
    offset = lambda i: F.aggregate(F.slice(lengths, 1, i), F.length("repeated"), lambda total, n: total + n)
    spans = F.transform(
        "new",
        lambda x, i: F.when(x["target"], F.struct((offset(i) + x["head"]).alias("start"), (F.length(x["line"]) - x["head"] - len(END)).alias("length"))),
    )
    repeated_cost = F.when(F.col("window") > 0, F.coalesce("system.cost", F.lit(0)) + F.coalesce(total("earlier"), F.lit(0))).otherwise(F.lit(0))
    return windows.select(
        F.col("id").alias(id_col),
        "window",
        F.concat("repeated", F.array_join(F.transform("new", lambda x: x["line"]), "")).alias("text"),
        F.length("repeated").alias("repeated_chars"),
        F.filter(spans, lambda x: x.isNotNull()).alias("loss"),
        (repeated_cost + total("new")).alias("n_tokens"),
    )


def read_windows(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Conversations read back from their windows: id, turns (role, text), targets and formatted_chars."""
    targets = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x["start"] + 1, x["length"])))
    part = F.struct("window", F.expr("substring(text, repeated_chars + 1)").alias("new"), targets.alias("targets"))
    whole = windows.groupBy(id_col).agg(F.sort_array(F.collect_list(part)).alias("parts"), F.sum(F.length("text")).alias("formatted_chars"))
    lines = F.split(F.array_join(F.transform("parts", lambda x: x["new"]), ""), END)

    def turn(line: Column) -> Column:
        at = F.instr(line, F.lit(BETWEEN))
        return F.struct(
            unescape(F.substring(line, F.lit(len(START) + 1), at - len(START) - 1)).alias("role"),
            unescape(F.substring(line, at + len(BETWEEN), F.length(line))).alias("text"),
        )

    return whole.select(
        id_col,
        F.transform(F.slice(lines, 1, F.size(lines) - 1), turn).alias("turns"),
        F.flatten(F.transform("parts", lambda x: x["targets"])).alias("targets"),
        "formatted_chars",
    )
