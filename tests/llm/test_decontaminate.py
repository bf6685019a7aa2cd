"""Decontamination against a search of every window in made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from bomlens.llm import decontaminate


def words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def by_hand(docs, items):
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(10, len(w))
            for i in range(len(w) - size + 1 if size else 0):
                for k in range(len(own) - size + 1):
                    if own[k : k + size] == w[i : i + size]:
                        hit |= set(range(k, k + size))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(own), len(hit), len(found), digest, bool(hit))
    return out


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(40)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(9, 30))) for i in range(12)]
    items += [(20, "Short, item!"), (21, ""), (22, None), (3, items[3][1]), (10, "solo")]
    docs = [(1, None), (2, ""), (3, "?!"), (4, text(400)), (5, "a short ITEM b solo c"), (6, "short it em")]
    for i in range(7, 60):
        parts = [text(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            w = (rng.choice(items)[1] or "").upper().split()
            parts += [" -- ".join(w[rng.randint(0, 3) :]), text(rng.randint(0, 9))]
        docs.append((i, "\n".join(parts)))
    # A column named like the working column must survive.
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, hits string")
    return docs, items, frame.repartition(3), spark.createDataFrame(items, "item_id long, text string")


def test_report_matches_every_window(tables):
    docs, items, frame, benchmark = tables
    got = {r[0]: tuple(r)[1:6] for r in decontaminate.contamination_report(frame, benchmark).collect()}
    assert got == by_hand(docs, items)


def test_joined_windows_give_the_same(tables):
    _, _, frame, benchmark = tables
    frame = frame.select("doc_id", "text")
    rows = [
        {r[0]: r["h"] for r in decontaminate.with_contamination(frame, benchmark, "h", bound).collect()}
        for bound in (10**6, 0)
    ]
    assert rows[0] == rows[1]


def test_removal_leaves_no_passage_and_keeps_clean_texts(tables):
    docs, items, frame, benchmark = tables
    before = by_hand(docs, items)
    left = decontaminate.remove_contamination(frame, benchmark)
    assert left.columns == frame.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert texts.keys() == {i for i, r in before.items() if 2 * r[1] <= r[0]}
    for i, text in docs:
        if not before[i][4]:
            assert texts[i] == text
        elif i in texts:
            assert len(words(texts[i])) == before[i][0] - before[i][1]


def test_empty_tables(spark, tables):
    _, _, frame, benchmark = tables
    assert decontaminate.contamination_report(frame.limit(0), benchmark).count() == 0
    clean = decontaminate.contamination_report(frame, benchmark.limit(0))
    assert clean.where(F.col("contaminated")).count() == 0


def test_items_without_an_id_are_found(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"a b {passage} c d"), (2, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage)], "item_id long, text string")
    for most in (1000, 0):
        rows = decontaminate.with_contamination(docs, benchmark, "hits", most).orderBy("doc_id").collect()
        assert [[tuple(s) for s in r["hits"]["spans"]] for r in rows] == [[(2, 14)], []]
        assert all(r["hits"]["items"] == [] for r in rows)
