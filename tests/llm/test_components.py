"""Connected components against a walk over made-up links."""

from __future__ import annotations

import random

import pytest

from bomlens.llm import components


def by_hand(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return set(found.items())


@pytest.mark.parametrize("at_a_time", [500_000, 3])
def test_components(spark, monkeypatch, at_a_time):
    monkeypatch.setattr(components, "LINKS_AT_A_TIME", at_a_time)
    rng = random.Random(1)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(120)]
    links += [(i + 1, i) for i in range(1000, 1200)] + [(None, 5), (6, None), (7, 7), *links[:9]]
    rng.shuffle(links)
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = [tuple(r) for r in components.connected_components(table).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(links)


def test_without_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
