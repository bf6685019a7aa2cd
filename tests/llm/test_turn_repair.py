"""Conversation repair against trying all edits. The turns are made up."""

from __future__ import annotations

import random
import re
from functools import cache

import pytest

from bomlens.llm import turn_repair


def by_hand(turns):
    """The cheapest audit over whole strings, ties by ASCII order."""

    @cache
    def best(i, state, inserts):
        found = []
        if i == len(turns) and state in ("", "a"):
            found.append((0, ""))
        after = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
        if inserts < 2:
            cost, rest = best(i, after, inserts + 1)
            found.append((cost + 5, "I" + rest))
        if i < len(turns):
            role, fault = turns[i]
            cost, rest = best(i + 1, state, 0)
            found.append((cost + 2, "D" + rest))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                cost, rest = best(i + 1, after, 0)
                found.append((cost + more + 1, "R" + rest))
                if role[:1] == after or (role[:1] == "s" and not state):
                    cost, rest = best(i + 1, role[:1], 0)
                    found.append((cost + more, "K" + rest))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 5])
def test_cheapest_edits(monkeypatch, prime):
    """With the small prime, many hashes collide."""
    monkeypatch.setattr(turn_repair, "_PRIME", prime)
    rng = random.Random(prime)
    for n in [0, 1, 2, 3] * 40 + [12, 25] * 40:
        turns = [
            (rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice([None, None, "blank", "duplicate", "truncated"]))
            for _ in range(n)
        ]
        assert turn_repair.cheapest_edits(turns) == by_hand(tuple(turns))


def test_order_of_edits():
    rng = random.Random(4)
    lists = [turn_repair.Edits()]
    for _ in range(300):
        lists.append(turn_repair.Edits(rng.choice(lists[-9:]), rng.choice("DK")))
    for a, b in zip(rng.choices(lists, k=500), rng.choices(lists, k=500)):
        assert turn_repair.precedes(a, b) == (str(a) < str(b))


def test_repaired_turns_are_sound(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t\n", None, "Well. \n", " "]
    rows = [
        (c, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", None]), rng.choice(texts), 0)
        for c in range(60)
        for _ in range(rng.randint(1, 14))
    ]
    rows += [(None, 1, "user", "Hi.", 0), (99, 0, "user", "long " * 50_000 + ".", 0)] + rows[:4]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    audits = turn_repair.conversation_audits(turns.repartition(5))
    repaired = {}
    for r in turn_repair.repaired_turns(turns.repartition(3), audits).collect():
        repaired.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"]))
    found = {r["conv_id"]: r for r in audits.collect()}
    assert set(found) == {r[0] for r in rows}
    for conv_id, report in found.items():
        own = [r for r in rows if r[0] == conv_id]
        numbers = {r[1] for r in own if r[1] is not None}
        assert report["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report["blank"] == sum(not (r[3] or "").strip(turn_repair.BLANKS) for r in own)
        left = sorted(repaired.get(conv_id, []))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in left))
        assert len(left) == len(report["audit"].replace("D", ""))
        kept = [(r or "", t or "") for _, _, r, t, _ in own]
        for (_, role, text), edit in zip(left, report["audit"].replace("D", "")):
            assert edit != "K" or (role, text) in kept
    assert found[99]["audit"] == "D"


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = turn_repair.conversation_audits(turns)
    assert audits.isEmpty() and turn_repair.repaired_turns(turns, audits).isEmpty()
