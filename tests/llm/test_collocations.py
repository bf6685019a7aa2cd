"""Collocations against plain counting of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bomlens.llm import collocations


def by_hand(rows, min_count, top):
    totals, counts = Counter(), Counter()
    for text, lang in rows:
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[(lang or "und", *words[i : i + size])] += 1
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    absorbed = set()
    for (lang, *words), n in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                if 100 * n >= 80 * counts[part]:
                    absorbed.add(part)
    found = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) in absorbed:
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    }


def made_up(rng, n):
    words = ["New", "york", "Éa", "éa", "x y", "z", "in", "the", "city", "of", "\U0001f600", "Ää", "q#"]
    rows = [(None, "en"), ("", None), (" \t\n..", "en"), ("york " * 3000, "en")]
    for _ in range(n):
        text = ""
        for _ in range(rng.randint(1, 60)):
            chunk = rng.choice(["in the city of", "New york", rng.choice(words), rng.choice(words)])
            text += chunk + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! "])
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    return rows + rows[-5:]


@pytest.mark.parametrize("budget", [1_000_000, 200])
def test_phrases_match_plain_counting(spark, monkeypatch, budget):
    """With the small budget, frequent pairs are spread over several groups."""
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", budget)
    rows = made_up(random.Random(3), 400)
    docs = spark.createDataFrame([(t, la, 1) for t, la in rows], "text string, lang string, n int")
    found = collocations.collocations(docs.repartition(4), 30, 18)
    expected = by_hand(rows, 30, 18)
    assert len(expected) > 30
    assert {tuple(r) for r in found.collect()} == expected


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()
