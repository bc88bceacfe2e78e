"""Repair the turns of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn.
Every turn is kept, given the other role or deleted, and missing turns are inserted, at the
least total cost. While reading along, a conversation is in one of four states: nothing yet,
or after a system, user or assistant turn.

The edits are found by divide and conquer: costs from the front and costs from the back meet
in the middle, one state is chosen there, and both halves go on by themselves. No table of all
turns is kept. Long conversations are cut into blocks, which meet in the same way: each block is
summed up by its cost from every state to every other, so its turns stay where they are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.common import cut

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: Cost of each edit; a turn that breaks off and stays adds TRUNCATED.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

#: States, and the state after adding a user or assistant turn, whichever is due.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
#: Turns that a state lets stay, by the first letter of their role.
FITS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Kinds of turns: one to delete, and the end of the conversation. The others are the first
#: letter of the role, or "-" for unknown roles, in upper case or "+" if the text breaks off.
GONE, END = "x", "$"

#: Turns in a block, as a power of two.
BLOCK_BITS = 12

#: From (state before, state after) to (cost, edits).
Step = dict[tuple[int, int], tuple[int, object]]


def turn_step(kind: str) -> Step:
    """The cheapest edits that lead over a turn from each state to each other.

    Of equally cheap ones, the first in alphabetical order. Turns are inserted before it.
    """
    step: Step = {}
    for start in range(4):
        state, cost, edits = start, 0, ""
        for _ in range(3):
            if kind == END:
                ways = [("", NOTHING, 0)] if state in (NOTHING, ASSISTANT) else []
            else:
                ways = [(DELETE, state, COSTS[DELETE])]
            if kind not in (GONE, END):
                extra = TRUNCATED if kind.isupper() or kind == "+" else 0
                ways.append((REROLE, DUE[state], COSTS[REROLE] + extra))
                if (state, kind.lower()) in FITS:
                    ways.append((KEEP, FITS[state, kind.lower()], COSTS[KEEP] + extra))
            for edit, end, price in ways:
                way = (cost + price, edits + edit)
                step[start, end] = min(step.get((start, end), way), way)
            state, cost, edits = DUE[state], cost + COSTS[INSERT], edits + INSERT
    return step


def ahead(costs: dict, step: Step) -> dict:
    """Costs and ranks of the states after a step, from those before it.

    The rank orders the edits that lead to each state alphabetically. Edits that lead to
    different states differ before either ends, so what follows can't change their order.
    """
    best: dict = {}
    for (start, end), (cost, edits) in step.items():
        if start in costs:
            way = (costs[start][0] + cost, costs[start][1], edits)
            best[end] = min(best.get(end, way), way)
    order = sorted(best, key=lambda state: best[state][1:])
    return {state: (best[state][0], rank) for rank, state in enumerate(order)}


def meet(steps: list[Step], start: int, end: int) -> list[int]:
    """The states before, between and after ``steps`` on the cheapest way, the first in order."""
    if len(steps) < 2:
        return [start, end]
    half = len(steps) // 2
    front, back = {start: (0, 0)}, {end: 0}
    for step in steps[:half]:
        front = ahead(front, step)
    for step in reversed(steps[half:]):
        costs = {}
        for (a, b), (cost, _) in step.items():
            if b in back:
                costs[a] = min(costs.get(a, cost + back[b]), cost + back[b])
        back = costs
    middle = min(front.keys() & back.keys(), key=lambda state: (front[state][0] + back[state], front[state][1]))
    return meet(steps[:half], start, middle)[:-1] + meet(steps[half:], middle, end)


def block_step(kinds: str) -> Step:
    """A whole block as one step; its edits are given by their rank."""
    steps, out = {kind: turn_step(kind) for kind in set(kinds)}, {}
    for start in range(4):
        costs = {start: (0, 0)}
        for kind in kinds:
            costs = ahead(costs, steps[kind])
        out |= {(start, end): way for end, way in costs.items()}
    return out


def turn_edits(kinds: str, start: int, end: int) -> list[str]:
    """Edits of every turn of a block that leads from one state to another.

    K keeps and D deletes the turn, U and A make it a user or assistant turn, and u and a
    insert one. The edits after the last turn, at the end of a conversation, belong to it.
    """
    steps = {kind: turn_step(kind) for kind in set(kinds)}
    path, out = meet([steps[kind] for kind in kinds], start, end), []
    for kind, state, after in zip(kinds, path, path[1:]):
        edits = ""
        for edit in steps[kind][state, after][1]:
            if edit in (REROLE, INSERT):
                state = DUE[state]
                edit = ("U" if state == USER else "A") if edit == REROLE else "u" if state == USER else "a"
            edits += edit
        out.append(edits)
    if kinds.endswith(END):
        rest = out.pop()
        out[-1] += rest
    return out


def _summed_up(kinds: pd.Series) -> pd.Series:
    known = {k: [x for (a, b), (cost, rank) in block_step(k).items() for x in (a, b, cost, rank)] for k in set(kinds)}
    return kinds.map(known)


def _met(blocks: pd.Series) -> pd.Series:
    def states(steps) -> list[int]:
        read = [{(a, b): (cost, rank) for a, b, cost, rank in zip(*[iter(step.tolist())] * 4)} for step in steps]
        return meet([*read, turn_step(END)], NOTHING, NOTHING)[:-1]

    return blocks.map(states)


def _edited(kinds: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    known: dict = {}
    for key in zip(kinds, start, end):
        if key not in known:
            known[key] = turn_edits(*key)
    return pd.Series([known[key] for key in zip(kinds, start, end)])


def first_fault(text: Column, seen: Column) -> Column:
    """blank, duplicate (``seen`` before), truncated (no full stop, ! or ? at the end) or null."""
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen, "duplicate").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per edit of every conversation.

    Columns: the id; place and step, which order the edits of all conversations; edit (K keep,
    R give another role, D delete, I insert); the old turn, old_role and fault (blank, duplicate,
    truncated or null), all null for inserted turns; and role and text after the edit. Rows
    other than D are the repaired conversation. Deleted turns keep their role and text here.

    Blank turns and repetitions of an earlier role and text must go. Of equally cheap repairs,
    the first in alphabetical order of the edits counts. A null role or text counts as one
    space. Null turn numbers come first; equal ones stay in the order of the table. Turns with
    a null id form one conversation. Other columns are ignored. An empty table gives no rows.
    """
    filled = lambda column: F.coalesce(F.col(column), F.lit(" "))
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), filled(role_col).alias("old_role"), filled(text_col).alias("text")
    )
    rows = cut(rows.withColumn("row", F.monotonically_increasing_id()))
    order = ["id", "turn", "row"]
    small = rows.select(*order, "old_role", F.unhex(F.sha2("text", 256)).alias("digest"), first_fault(F.col("text"), F.lit(False)).alias("fault"))
    # A number that follows the order and splits long conversations over many partitions.
    placed = cut(small.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    first = placed.groupBy("id", "old_role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    initial = F.substring("old_role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    fault = F.when((F.col("fault") != "blank") | F.col("fault").isNull(), F.when(F.col("first").isNull(), "duplicate")).otherwise("blank")
    fault = F.coalesce(fault, "fault")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.translate(F.upper(initial), "-", "+")).otherwise(initial)
    marked = placed.join(first, "place", "left").withColumn("fault", fault)
    turn = F.struct("place", "row", "fault", kind.alias("kind"))
    blocks = marked.groupBy("id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    blocks = cut(blocks.withColumn("kinds", F.array_join("turns.kind", "")))

    summed_up, met, edited = (F.pandas_udf(f, t) for f, t in ((_summed_up, "array<int>"), (_met, "array<int>"), (_edited, "array<string>")))
    step = F.struct("block", F.col("turns")[0]["place"].alias("first"), summed_up("kinds").alias("step"))
    whole = blocks.groupBy("id").agg(F.sort_array(F.collect_list(step)).alias("steps")).withColumn("states", met("steps.step"))
    # The last block also closes the conversation.
    between = F.transform(
        "steps",
        lambda x, i: F.struct(
            x["first"].alias("first"), F.col("states")[i].alias("start"),
            F.when(i + 1 < F.size("steps"), F.col("states")[i + 1]).otherwise(NOTHING).alias("end"), (i + 1 == F.size("steps")).alias("last"),
        ),
    )
    ends = whole.select(F.inline(between))
    blocks = blocks.withColumn("first", F.col("turns")[0]["place"]).join(ends, "first")
    kinds = F.concat("kinds", F.when(F.col("last"), END).otherwise(""))
    edits = blocks.withColumn("edits", edited(kinds, F.col("start"), F.col("end")))
    edits = edits.select(F.inline(F.arrays_zip("turns", "edits"))).select("turns.place", "turns.row", "turns.fault", "edits")
    found = edits.join(rows, "row").select("*", F.posexplode(F.split("edits", "")).alias("step", "code"))
    inserted, code = F.col("code").isin("u", "a"), F.col("code")
    old = lambda column: F.when(~inserted, F.col(column)).alias(column)
    return found.select(
        F.col("id").alias(id_col),
        "place",
        "step",
        F.translate("code", "UAua", REROLE * 2 + INSERT * 2).alias("edit"),
        old("turn"),
        old("old_role"),
        old("fault"),
        F.when(F.lower("code") == "u", "user").when(F.lower("code") == "a", "assistant").otherwise(F.col("old_role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
