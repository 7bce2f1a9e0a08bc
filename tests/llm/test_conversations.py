"""The prefix trie and the repair of conversations against brute-force versions.
All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from brewlake.llm import prefix_trie
from brewlake.llm.structure_repair import STEPS, lightest_repair, plan_repairs, repaired_turns

RNG = random.Random(8)
TURNS = "conv_id long, turn long, role string, text string"


def conversations(spark, convs: dict[int, list[tuple[str | None, str | None]]]):
    rows = [(c, i if i else None, r, t) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    RNG.shuffle(rows)
    return spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], TURNS)


def made_up() -> dict[int, list]:
    """Conversations over few turns, so that many begin alike; one is long."""
    few = [("user", "a"), ("user", "bb"), ("assistant", "ccc"), (None, None), ("", "é🍺")]
    convs = {c: [RNG.choice(few) for _ in range(RNG.randrange(1, 7))] for c in range(300)}
    return convs | {c: [few[0], few[1]] for c in range(300, 400)} | {500: [few[0]] * 3000, 501: [few[0]] * 2999 + [few[1]]}


@pytest.mark.parametrize(("shard", "cells"), [(10**6, 1 << 24), (150, 1 << 24), (150, 64)])
def test_trie_matches_brute_force(spark, monkeypatch, shard, cells):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefix_trie, "CELLS", cells)
    convs = made_up()
    empty = [900, 901]
    ids = spark.createDataFrame([(c,) for c in [*convs, *empty]], "conv_id long")
    sequences = prefix_trie.turn_sequences(conversations(spark, convs), ids)
    got = prefix_trie.prefix_nodes(sequences).collect()
    members, last = defaultdict(list), {}
    for c, turns in [*convs.items(), *[(e, []) for e in empty]]:
        path = hashlib.sha256()
        members[0, path.digest()].append(c)
        for d, (r, t) in enumerate(turns, 1):
            above = path.digest()
            path.update(repr((r or "", t or "")).encode())
            members[d, path.digest()].append(c)
            last[d, path.digest()] = (d - 1, above), len(t or "")
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, reverse=True, key=lambda n: n[0]):
        leaves[node] = leaves[node] or 1
        if node in last:
            up, chars = last[node]
            saved[node] += (len(members[node]) - 1) * chars
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    length = {c: len(t) for c, t in convs.items()}
    expected = Counter(
        (
            node[0],
            min(m),
            min(members[last[node][0]]) if node in last else None,
            len(m),
            children[node],
            leaves[node],
            saved[node],
            min((c for c in m if length.get(c, 0) == node[0]), default=None),
        )
        for node, m in members.items()
    )
    assert Counter(tuple(r) for r in got) == expected
    digests = {r.ends: r.sha256 for r in prefix_trie.ending_digests(sequences).collect()}
    assert digests[900] == hashlib.sha256(b"900,901").hexdigest()
    assert len(digests) == sum(e[-1] is not None for e in expected)


def test_trie_without_conversations(spark):
    none = prefix_trie.turn_sequences(spark.createDataFrame([], TURNS))
    assert prefix_trie.prefix_nodes(none).count() == 0
    assert prefix_trie.ending_digests(none).count() == 0


@lru_cache(None)
def cheapest(turns: str, state: int = 0, inserted: int = 0) -> tuple[int, str]:
    """The least (cost, edits) by trying everything."""
    found = [(0, "")] if not turns and state in (0, 3) else []
    steps = [(x, after) for (before, x), after in STEPS.items() if before == state]
    if inserted < 2:
        found += [(c + 5, "I" + a) for x, after in steps if x != "s" for c, a in [cheapest(turns, after, inserted + 1)]]
    if turns:
        row, rest = turns[0], turns[1:]
        c, a = cheapest(rest, state)
        found.append((c + 2, "D" + a))
        for x, after in steps if row != "x" else []:
            c, a = cheapest(rest, after)
            c += 5 * (row in "SUA!")
            found += [(c, "K" + a)] if x == row.lower() else []
            found += [(c + 1, "R" + a)] if x != "s" else []
    return min(found, default=(10**9, ""))


def test_lightest_repair_matches_brute_force():
    for _ in range(5000):
        turns = "".join(RNG.choice("suauauaSUAx?!") for _ in range(RNG.randrange(9)))
        assert lightest_repair(turns) == cheapest(turns), turns


def test_repairs_are_sound_and_planned_from_faults(spark):
    convs = {
        1: [("user", "Hi."), ("assistant", "Yes?")],
        2: [("user", "Hi."), ("user", "Hi."), ("assistant", " \n"), ("assistant", "Well")],
        3: [(None, None), ("tool", "x.")],
        4: [("system", "Be kind."), ("assistant", "Hello!"), ("user", "Ok.")],
        5: [("user", f"{i}.") if i % 2 == 0 else ("assistant", f"{i}!") for i in range(5001)],
    }
    turns = conversations(spark, convs)
    plans = plan_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[2] == (0, 1, 1, 1, 2, *cheapest("uxxA"))
    assert got[3][1:5] == (1, 0, 0, 1) and got[3][5:] == cheapest("x?")
    assert got[4][5:] == cheapest("sau")
    # One turn of the long conversation has no partner.
    assert got[5][5] == 2 and Counter(got[5][6]) == {"K": 5000, "D": 1}
    rows = repaired_turns(turns, plans).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
    for r in rows.collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in r.t))
        assert [t.turn for t in r.t] == list(range(len(r.t)))
        if r.conv_id == 1:
            assert [(t.role, t.text) for t in r.t] == convs[1]


def test_repairs_of_odd_turn_numbers_and_no_turns(spark):
    rows = [(1, 3, "user", "A."), (1, 9, "assistant", "B."), (1, None, "system", "C."), (2, None, "user", "D.")]
    got = {r.conv_id: (r.gaps, r.audit) for r in plan_repairs(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {1: (5, "KKK"), 2: (0, "D")}
    none = spark.createDataFrame([], TURNS)
    assert plan_repairs(none).count() == 0
    assert repaired_turns(none, plan_repairs(none)).count() == 0
