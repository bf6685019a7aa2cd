"""Mixing: targets by hand, and how near the mix comes, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bomlens.llm import mixing


def targets_by_hand(sizes):
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, capped = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in sizes if s not in capped]
        total = sum(weights[s] for s in open_)
        above = [s for s in open_ if left * weights[s] / total > 2 * sizes[s]]
        if not above:
            return capped | {s: left * weights[s] / total for s in open_}
        capped |= {s: 2 * sizes[s] for s in above}
        left = 1.5 * sum(sizes.values()) - sum(capped.values())


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(6)
    names = ["a", "B", "é", "z", None, "", "hot"]
    rows = []
    for i in range(3000):
        source = "hot" if rng.random() < 0.4 else rng.choice(names)
        text = rng.choice([None, "", "x " * 900]) if rng.random() < 0.02 else "w\t" * rng.randint(1, 60)
        rows.append((i, text, source, 1))
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")


def test_plan(documents):
    rows, docs = documents
    plan = {r["doc_id"]: r for r in mixing.mixing_plan(docs.repartition(7)).collect()}
    sizes, taken, longest = Counter(), Counter(), Counter()
    for i, text, source, _ in rows:
        r = plan[i]
        assert r["size"] == len((text or "").split())
        assert r["taken"] == r["size"] * len(r["shards"]) <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        longest[source] = max(longest[source], r["size"])
    expected = targets_by_hand(sizes)
    for i, _, source, _ in rows:
        assert plan[i]["source_size"] == sizes[source]
        assert plan[i]["target"] == pytest.approx(expected[source])
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= longest[source] / 2 + 1
    again = {r["doc_id"]: r for r in mixing.mixing_plan(docs.repartition(2)).collect()}
    assert again == plan
    shards = Counter(s for r in plan.values() for s in r["shards"])
    assert len(shards) == 2**mixing.TREE_LEVELS
    assert max(shards.values()) < 1.5 * min(shards.values())


def test_mixed_rows_follow_the_plan(documents):
    _, docs = documents
    out = mixing.mixed(docs)
    assert out.columns == [*docs.columns, "place", "_shard"]
    want = Counter({r["doc_id"]: len(r["shards"]) for r in mixing.mixing_plan(docs).collect()})
    assert Counter(r["doc_id"] for r in out.select("doc_id").collect()) == +want


def test_nothing_to_mix(spark):
    kind = "doc_id long, text string, source string"
    assert mixing.mixing_plan(spark.createDataFrame([], kind)).count() == 0
    (row,) = mixing.mixing_plan(spark.createDataFrame([(1, None, None)], kind)).collect()
    assert (row["size"], row["target"], row["taken"]) == (0, 0.0, 0)


def test_mix_joins_documents_with_small_tables_only(documents, monkeypatch):
    """Texts move once, to their shards: no join needs a row for every document."""
    _, docs = documents
    monkeypatch.setattr(mixing, "N_BLOCKS", 64)
    stored, plain = [], mixing.materialize
    monkeypatch.setattr(mixing, "materialize", lambda df: stored.append(plain(df)) or stored[-1])
    read = set(mixing.mixed(docs).inputFiles())
    joined = [df.count() for df in stored if read & set(df.inputFiles())]
    assert joined and max(joined) < 200
    assert not read & set(stored[0].inputFiles())
