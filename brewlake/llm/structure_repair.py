"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn followed by pairs
of a user and an assistant turn. Turns may be kept (cost 0), get another role
(1), be deleted (2) or be inserted with an empty text (5). Blank turns and
repeated ones must go; keeping a turn that breaks off costs 5 more.

The cheapest edits are the lightest derivation of a weighted deduction system.
An item ``(rows, state)`` says that the last ``rows`` turns can be edited so
that they complete a sound conversation from ``state``; it follows from an item
for one turn less and what happens to that turn, or from one for as many turns
and an insertion. Items are taken from an agenda by (cost, turns covered, edit),
none of which any deduction lowers, so an item is final when it is taken, and
the search ends with the item for the whole conversation. Of equally cheap
repairs, the one whose edits (D, I, K, R) come first in the alphabet is taken.

Per conversation, only one hash, role initial and mark of each turn are gathered;
the texts are then edited in one sorted pass. Odd input: a null role is unknown
and a null text blank; null turn numbers come first, and turns with the same
number are ordered by role, then in a fixed order that depends on their text;
rows without a conversation id are left out; no turns give no conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
# A conversation's state by its last turn, and the turn that leads to the next.
START, SYSTEM, USER, DONE = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): DONE, (DONE, "u"): USER}
INTO = {after: [(turn, before) for (before, turn), a in STEPS.items() if a == after] for after in range(4)}
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", DONE: "user"}
BLANK_CHARACTERS = " \t\n\x0b\x0c\r"

NUMBERS = ["blank", "duplicate", "truncated", "illegal", "cost"]
PLAN = T.StructType([T.StructField(c, T.LongType()) for c in NUMBERS] + [T.StructField("audit", T.StringType())])


def lightest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits for a conversation with one character per turn: its role's
    initial, upper-case if the text breaks off; ``x`` if the turn must go; ``?``
    (or ``!``, if broken off) for other roles."""
    agenda, final = [(0, 0, "", START, -1), (0, 0, "", DONE, -1)], {}
    while (len(turns), START) not in final:
        cost, rows, edit, state, after = heappop(agenda)
        if (rows, state) in final:
            continue
        final[rows, state] = cost, edit, after
        for turn, before in INTO[state]:
            if turn != "s":
                heappush(agenda, (cost + INSERT, rows, "I", before, state))
        if rows == len(turns):
            continue
        row = turns[-1 - rows]
        heappush(agenda, (cost + DELETE, rows + 1, "D", state, state))
        if row == "x":
            continue
        kept = cost + BROKEN * (row in "SUA!")
        for turn, before in INTO[state]:
            if turn == row.lower():
                heappush(agenda, (kept, rows + 1, "K", before, state))
            elif turn != "s":
                heappush(agenda, (kept + ROLE, rows + 1, "R", before, state))
    rows, state, audit = len(turns), START, []
    while final[rows, state][1]:
        _, edit, after = final[rows, state]
        audit.append(edit)
        rows, state = rows - (edit != "I"), after
    return final[len(turns), START][0], "".join(audit)


def turn_order(role, text) -> list:
    """What orders the turns of a conversation."""
    return [F.col("turn"), role.alias("role"), F.xxhash64(role, text).alias("content")]


@F.pandas_udf(PLAN)
def _plan(initials: pd.Series, marks: pd.Series, contents: pd.Series) -> pd.DataFrame:
    # Many conversations have the same faults.
    out, known = [], {}
    for roles, ends, hashes in zip(initials, marks, contents):
        seen: set[int] = set()
        turns, faults = [], {"b": 0, "d": 0, "t": 0}
        for role, end, content in zip(roles, ends, hashes.tolist()):
            fault = end if end == "b" or content not in seen else "d"
            seen.add(content)
            if fault in faults:
                faults[fault] += 1
            turns.append("x" if fault in "bd" else {"?": "!"}.get(role, role.upper()) if fault == "t" else role)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        pattern = "".join(turns)
        if pattern not in known:
            known[pattern] = lightest_repair(pattern)
        out.append((*faults.values(), illegal, *known[pattern]))
    return pd.DataFrame(out, columns=PLAN.names)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: missing
    turn numbers (``gaps``), turns that are blank, repeated or break off (the
    first of these counts), neighbours whose roles don't follow each other
    (``illegal``), and the cheapest repair's ``cost`` and edits (``audit``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    initial = F.substring(role, 1, 1)
    body = F.rtrim(text, F.lit(BLANK_CHARACTERS))
    mark = F.when(body == "", "b").when(F.substring(body, -1, 1).isin(".", "!", "?"), ".").otherwise("t")
    one = F.struct(
        *turn_order(role, text), F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"), mark.alias("mark")
    )
    number = F.col("turn")
    # The turn numbers of a conversation are counted from the gathered rows.
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(one)).alias("rows"), (F.max(number) - F.min(number) + 1).alias("span")
    )
    distinct = F.size(F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull())))
    plan = _plan(F.array_join("rows.initial", ""), F.array_join("rows.mark", ""), F.col("rows.content"))
    return rows.select(
        "conv_id", F.coalesce(F.col("span") - distinct, F.lit(0)).cast("long").alias("gaps"), plan.alias("plan")
    ).select("conv_id", "gaps", "plan.*")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after ``plans(conv_id, audit)``: ``(conv_id, turn, role, text)``,
    numbered from 0. A conversation's turns follow each other in one partition."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", F.lit(1).alias("kind"), *turn_order(role, text), text.alias("text"))
    # A conversation's edits sort before its turns.
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields[2:5]]
    edits = plans.select("conv_id", F.lit(0).alias("kind"), *blank, F.col("audit").alias("text"))
    together = rows.unionByName(edits).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", "kind", "turn", "role", "content").select("conv_id", "kind", "role", "text")
    key = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_edit, f"conv_id {key}, turn long, role string, text string")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to the turns that follow them. Only one batch is held."""
    conv, audit, at, state, turn = None, "", 0, START, 0
    for b in batches:
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal state, turn
            out.append((conv, turn, role, text))
            state, turn = STEPS[state, role[0]], turn + 1

        def inserted() -> None:
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                add(NEXT_ROLE[state], "")
                at += 1

        for key, kind, role, text in zip(*(c.to_pylist() for c in b.columns)):
            if kind == 0:
                conv, audit, at, state, turn = key, text, 0, START, 0
            else:
                if audit[at] != "D":
                    add(role if audit[at] == "K" else NEXT_ROLE[state], text)
                at += 1
            inserted()
        columns = list(zip(*out)) or [[]] * 4
        types = [b.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "turn", "role", "text"])
