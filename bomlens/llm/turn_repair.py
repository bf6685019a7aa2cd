"""Repair damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant in alternation, the assistant last. Turns that are blank or
repeat an earlier one have to go, and leaving a truncated one in has its price.
The edits are Keep, Rerole (to user or assistant), Delete and Insert (an empty
turn); of equally cheap audits the first in ASCII order is taken.

The search goes through the turns once and keeps, for each state of the
pattern, the best audit so far. Audits share their beginnings: each is a linked
node with its last edit, a rolling hash of all edits, and a pointer that skips
back in steps of binary length. Two equally cheap ones are compared by searching
over these pointers for the longest beginning that they have in common; equal
hashes are verified on the edits themselves.

Conversations are read as streams of sorted turns, so memory holds one node per
edit and one digest per turn, but never the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATED_COST = 5
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
SENTENCE_ENDS = (".", "!", "?")

#: States of the pattern by the initial of the turn before; "" is the start.
#: The value is the initial, other than that of a system turn, that may follow.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
ROWS_AT_A_TIME = 2_000

_PRIME = (1 << 61) - 1

AUDITS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
TURNS = "conv_id long, place long, role string, text string"


class Edits:
    """A list of edits that shares its beginning with other lists."""

    __slots__ = ("before", "code", "edit", "length", "skip")

    def __init__(self, before: Edits | None = None, edit: str = "") -> None:
        self.before, self.edit = before or self, edit
        self.length = before.length + 1 if before else 0
        self.code = (before.code * 1_000_003 + ord(edit)) % _PRIME if before else 1
        self.skip = self.before
        if before and before.length - before.skip.length == before.skip.length - before.skip.skip.length:
            self.skip = before.skip.skip

    def __str__(self) -> str:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.before
        return "".join(reversed(edits))

    def first(self, length: int) -> Edits:
        """The beginning of this list that has ``length`` edits."""
        node = self
        while node.length > length:
            node = node.skip if node.skip.length >= length else node.before
        return node


def _equal(a: Edits, b: Edits) -> bool:
    """Whether lists of one length and hash have the same edits."""
    while a is not b:
        if a.edit != b.edit:
            return False
        a, b = a.before, b.before
    return True


def precedes(a: Edits, b: Edits) -> bool:
    """Whether ``a`` comes before ``b`` in ASCII order."""
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.code == y.code:
        return a.length < b.length if _equal(x, y) else str(a) < str(b)
    while x.before.code != y.before.code:
        x, y = (x.skip, y.skip) if x.skip.code != y.skip.code else (x.before, y.before)
    return x.edit < y.edit if _equal(x.before, y.before) else str(a) < str(b)


Best = dict[str, tuple[int, Edits]]


def _offer(best: Best, state: str, cost: int, before: Edits, edit: str) -> None:
    if state not in best or cost <= best[state][0]:
        edits = Edits(before, edit)
        if state not in best or cost < best[state][0] or precedes(edits, best[state][1]):
            best[state] = (cost, edits)


def _with_inserts(best: Best) -> Best:
    """Two inserts reach every state; more would only go in circles."""
    for _ in range(2):
        for state, (cost, edits) in list(best.items()):
            _offer(best, FOLLOWS[state], cost + INSERT_COST, edits, "I")
    return best


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> tuple[int, str]:
    """(cost, audit) of turns given as (role, fault)."""
    best = _with_inserts({"": (0, Edits())})
    for role, fault in turns:
        after: Best = {}
        left = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, edits) in best.items():
            _offer(after, state, cost + DELETE_COST, edits, "D")
            if fault in ("blank", "duplicate"):
                continue
            wanted = FOLLOWS[state]
            _offer(after, wanted, cost + left + REROLE_COST, edits, "R")
            if role[:1] == wanted or (role[:1] == "s" and state == ""):
                _offer(after, role[:1], cost + left, edits, "K")
        best = _with_inserts(after)
    cost, edits = best[""]
    other_cost, other = best.get("a", best[""])
    if other_cost < cost or (other_cost == cost and precedes(other, edits)):
        cost, edits = other_cost, other
    return cost, str(edits)


def _faults(turns: Iterable[dict], report: dict) -> Iterator[tuple[str, str | None]]:
    """(role, first fault) of the sorted turns of one conversation; counts them
    in ``report``."""
    seen, before = set(), None
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        shown = text.rstrip(BLANKS)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = None
        if not shown:
            fault = "blank"
        elif digest in seen:
            fault = "duplicate"
        elif not shown.endswith(SENTENCE_ENDS):
            fault = "truncated"
        seen.add(digest)
        if fault:
            report[fault] += 1
        if before is not None and before + role[:1] not in ("su", "ua", "au"):
            report["illegal"] += 1
        before = role[:1]
        number = turn["turn"]
        if number is not None:
            if report["last"] is None:
                report["first"] = number
            if number != report["last"]:
                report["numbers"] += 1
            report["last"] = number
        yield role, fault


def _audit(turns: Iterable[dict]) -> dict:
    report = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "numbers"), 0) | {"last": None}
    cost, audit = cheapest_edits(_faults(turns, report))
    gaps = 0 if report["last"] is None else report["last"] - report["first"] + 1 - report["numbers"]
    return report | {"gaps": gaps, "cost": cost, "audit": audit}


def _repaired(turns: Iterator[dict]) -> Iterator[dict]:
    """The turns of one conversation after its edits, which come first."""
    audit = next(turns)["audit"]
    last = ""
    for place, edit in enumerate(audit):
        turn = {"role": None, "text": ""} if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = turn["role"] or ""
        if edit != "K":
            role = ROLES[FOLLOWS[last]]
        last = role[:1]
        yield {"place": place, "role": role, "text": turn["text"] or ""}


def by_conversation(
    rows: DataFrame, order: list[str], work: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """``work`` on the rows of each conversation, streamed in ``order``. A
    conversation is one sequence, so it is read in one task, a few rows at a
    time; rows without a ``conv_id`` form one conversation."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in batch.to_pylist())
        out = []
        for conv_id, own in groupby(stream, key=itemgetter("conv_id")):
            for row in work(own):
                out.append(row | {"conv_id": conv_id})
                if len(out) >= ROWS_AT_A_TIME:
                    yield _batch(out)
                    out = []
            for _ in own:
                pass
        if out:
            yield _batch(out)

    def _batch(out: list[dict]) -> pa.RecordBatch:
        kinds = {"long": pa.int64(), "string": pa.string()}
        fields = [(name, kinds[field.split()[1]]) for name, field in zip(names, schema.split(", "))]
        return pa.RecordBatch.from_pylist(out, pa.schema(fields))

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


def _plain(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        F.col("text").cast("string"),
    )


def conversation_audits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken by ``turn``, nulls first, equal ones by role and text. Returns
    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit): missing
    turn numbers, the turns by their first fault, neighbours whose roles cannot
    follow each other, and the edits' initials with their cost. Null roles and
    texts count as empty. Without turns there are no conversations.
    """
    return by_conversation(_plain(turns), ["turn", "role", "text"], lambda own: [_audit(own)], AUDITS)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the edits of ``audits`` (conv_id, audit) leave, reroled or
    inserted: (conv_id, place, role, text), in order of ``place``."""
    rows = _plain(turns).select("*", F.lit(None).cast("string").alias("audit"), F.lit(1).alias("kind"))
    edits = audits.select("conv_id", "audit", F.lit(0).alias("kind"))
    both = edits.unionByName(rows, allowMissingColumns=True)
    return by_conversation(both, ["kind", "turn", "role", "text"], _repaired, TURNS)
