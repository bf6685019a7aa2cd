"""Itemsets and rules against brute-force enumeration on small baskets.

The baskets are made up for the test: a few files over a small item
vocabulary, including a file with one item, a repeated line and a file
whose items are all infrequent.
"""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from bomlens.operators import mining
from bomlens.operators.ordering import with_global_rank


def _lines(spark, seed=7, n_files=23):
    rng = random.Random(seed)
    vocab = [("C1", "M1"), ("C1", "M2"), ("C2", "M1"), ("C3", "M3"), ("C4", "M4"), ("C5", "M5")]
    rows = []
    for f in range(n_files):
        k = rng.randint(1, 5)
        for item in rng.sample(vocab[:5], k):
            rows.append((f"f{f}.xlsx",) + item)
    rows.append(("f0.xlsx",) + rows[0][1:])  # a repeated line
    rows.append(("lonely.xlsx", "C9", "M9"))  # an all-infrequent file
    return spark.createDataFrame(rows, "source_file string, component string, material string")


def _baskets(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["source_file"], set()).add((r["component"], r["material"]))
    return out


def _brute_itemsets(baskets, share):
    b = len(baskets)
    items = sorted(set().union(*baskets.values()))
    out = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            n = sum(1 for s in baskets.values() if set(combo) <= s)
            if n * share.denominator >= b * share.numerator:
                out[combo] = n
    return out, b


@pytest.mark.parametrize("share", ["0.07", "0.2", "0.3"])
def test_frequent_itemsets_match_enumeration(spark, share):
    lines = _lines(spark)
    expect, b = _brute_itemsets(_baskets(lines), Fraction(share))
    got = {
        tuple((i["component"], i["material"]) for i in r["items"]): (r["basket_count"], r["support"])
        for r in mining.frequent_itemsets(spark, lines, share).collect()
    }
    assert {k: v[0] for k, v in got.items()} == expect
    for k, (n, s) in got.items():
        assert s == n / b


def test_mining_reads_frequent_items_only(spark, monkeypatch):
    """Rare items, most of what files hold, never reach the itemset search."""
    from pyspark.ml.fpm import FPGrowth

    given, fit = [], FPGrowth.fit
    monkeypatch.setattr(FPGrowth, "fit", lambda self, df: given.append(df) or fit(self, df))
    rows = [(f"f{i}", c, "M") for i in range(20) for c in ("A", "B", f"own{i}", f"other{i}")]
    lines = spark.createDataFrame([*rows, ("rest", "C", "M")], "source_file string, component string, material string")
    found = {tuple(i["component"] for i in r["items"]): r for r in mining.frequent_itemsets(spark, lines, "0.5").collect()}
    assert set(found) == {("A",), ("B",), ("A", "B")}
    assert all(r["basket_count"] == 20 and r["support"] == 20 / 21 for r in found.values())
    assert [[i["component"] for i in r["items"]] for r in given[0].collect()] == [["A", "B"]] * 20


def test_pair_rules_and_association_rules_match_enumeration(spark):
    lines = _lines(spark)
    baskets = _baskets(lines)
    sets, b = _brute_itemsets(baskets, Fraction("0.07"))
    conf = Fraction("0.5")
    expect_pairs = set()
    expect_all = set()
    for combo, n in sets.items():
        if len(combo) < 2:
            continue
        for c in combo:
            ante = tuple(x for x in combo if x != c)
            n_ante = sets[ante]
            if n * conf.denominator >= n_ante * conf.numerator:
                lift = (n / n_ante) * b / sets[(c,)]
                expect_all.add((ante, c, round(n / b, 12), round(n / n_ante, 12), round(lift, 9)))
                if len(ante) == 1:
                    expect_pairs.add((ante[0], c, round(n / b, 12), round(n / n_ante, 12), round(lift, 9)))
    got_pairs = {
        (
            (r["antecedent_component"], r["antecedent_material"]),
            (r["consequent_component"], r["consequent_material"]),
            round(r["support"], 12),
            round(r["confidence"], 12),
            round(r["lift"], 9),
        )
        for r in mining.pair_rules(lines).collect()
    }
    assert got_pairs == expect_pairs
    itemsets = mining.frequent_itemsets(spark, lines, "0.07")
    got_all = {
        (
            tuple((i["component"], i["material"]) for i in r["antecedent"]),
            (r["consequent_component"], r["consequent_material"]),
            round(r["support"], 12),
            round(r["confidence"], 12),
            round(r["lift"], 9),
        )
        for r in mining.association_rules(itemsets, b).collect()
    }
    assert got_all == expect_all


def test_no_baskets_no_itemsets(spark):
    empty = spark.createDataFrame([], "source_file string, component string, material string")
    assert mining.frequent_itemsets(spark, empty).count() == 0
    assert mining.pair_rules(empty).count() == 0


def test_global_rank_is_gapless_and_ordered(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, score int").repartition(7)
    ranked = with_global_rank(df, [F.col("score").desc(), F.col("id").asc()], "rank")
    got = [(r["id"], r["rank"]) for r in ranked.collect()]
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got, key=lambda r: r[1]) == [(r[0], i + 1) for i, r in enumerate(expect)]


@pytest.mark.parametrize("n", [60_000, 400_000])
def test_global_rank_keeps_every_row_over_many_partitions(spark, n):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    wide = session.range(n).select(
        "id",
        (F.col("id") % 97).alias("score"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("payload"),
    )
    ranked = with_global_rank(wide, [F.col("score").desc(), F.col("id").asc()], "rank")
    got = ranked.agg(
        F.count("*"), F.countDistinct("id"), F.countDistinct("rank"), F.min("rank"), F.max("rank")
    ).first()
    assert tuple(got) == (n, n, n, 1, n)
