"""Closed itemsets and the rule basis against enumeration of small baskets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from bomlens.operators import closed_sets, mining


def baskets_of(rng, n, items, longest):
    """Made-up baskets; a few items go together more often than by chance."""
    out = []
    for _ in range(n):
        basket = set(rng.sample(items, rng.randint(1, longest)))
        if rng.random() < 0.5:
            basket |= set(items[:3])
        out.append(frozenset(basket))
    return out


def lines_of(spark, baskets):
    rows = [(f"f{k}.xlsx", c, m) for k, b in enumerate(baskets) for c, m in b]
    rows += rows[:3]  # repeated lines change nothing
    return spark.createDataFrame(rows, "source_file string, component string, material string")


def all_frequent(baskets, share):
    """Every frequent itemset with its count, by enumeration."""
    counts = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), size):
                counts[items] = counts.get(items, 0) + 1
    return {s: n for s, n in counts.items() if n >= share * len(baskets)}


CASES = [(1, 12, 6, 5), (2, 40, 8, 6), (3, 25, 7, 7), (4, 1, 5, 5)]
ITEMS = [("C1", "X"), ("C1", "Y"), ("C10", "X"), ("C2", "ß"), ("C3", ""), ("Ü", "Z"), ("z", "a"), ("C9", "Q")]


@pytest.mark.parametrize("case", CASES)
def test_closed_sets_stand_for_all_frequent_sets(spark, monkeypatch, case):
    monkeypatch.setattr(closed_sets, "BLOCK_BASKETS", 5)
    monkeypatch.setattr(closed_sets, "PART_SETS", 3)
    seed, n, n_items, longest = case
    baskets = baskets_of(random.Random(seed), n, ITEMS[:n_items], min(longest, n_items))
    frequent = all_frequent(baskets, 0.2)
    closed = {
        s: c for s, c in frequent.items()
        if not any(set(s) < set(t) and d == c for t, d in frequent.items())
    }
    rows = closed_sets.closed_itemsets(lines_of(spark, baskets), "0.2").collect()
    assert {tuple(tuple(i) for i in r["items"]): r["basket_count"] for r in rows} == closed
    assert len(rows) == len(closed)
    assert all(r["size"] == len(r["items"]) and r["support"] == r["basket_count"] / n for r in rows)


@pytest.mark.parametrize("case", CASES[:3])
def test_every_rule_follows_from_the_basis(spark, case):
    seed, n, n_items, longest = case
    baskets = baskets_of(random.Random(seed), n, ITEMS[:n_items], min(longest, n_items))
    frequent = all_frequent(baskets, 0.2)
    lines = lines_of(spark, baskets)
    basis = [
        (frozenset(map(tuple, r["antecedent"])), frozenset(map(tuple, r["consequent"])), r["support"], r["confidence"], r["lift"])
        for r in closed_sets.rule_basis(lines, "0.2", "0.5").collect()
    ]
    held = lambda items: sum(items <= b for b in baskets)
    for ante, cons, support, confidence, lift in basis:
        both = held(ante | cons)
        assert support == both / n and confidence == both / held(ante)
        assert lift == pytest.approx(both * n / held(ante) / held(cons))
        assert all(held(ante - {i}) > held(ante) for i in ante if len(ante) > 1)
    assert len({b[:2] for b in basis}) == len(basis)
    for items, both in frequent.items():
        for c in items:
            ante = frozenset(items) - {c}
            if not ante:
                continue
            from_basis = [b for b in basis if b[0] <= ante and ante | {c} <= b[0] | b[1]]
            if both >= 0.5 * held(ante):
                assert max(b[2] for b in from_basis) == both / n
                assert max(b[3] for b in from_basis) == both / held(ante)
            else:
                assert not from_basis


def test_long_equal_baskets_give_few_rows(spark):
    """Two baskets of 60 common items: 2^60 frequent sets, one closed one."""
    common = [(f"K{i:02}", "M") for i in range(60)]
    rows = closed_sets.closed_itemsets(lines_of(spark, [common, common + [("X", "M")]]), "0.6").collect()
    assert [(r["size"], r["basket_count"]) for r in rows] == [(60, 2)]


def test_without_lines_there_are_no_sets(spark):
    lines = lines_of(spark, [])
    assert closed_sets.closed_itemsets(lines).isEmpty()
    assert closed_sets.rule_basis(lines).isEmpty()
    assert mining.basket_total(mining.item_incidence(lines)).first()["n_baskets"] == 0
