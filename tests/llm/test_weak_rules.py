"""Quality rules: measures by hand, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re

from bomlens.llm import weak_rules


def by_hand(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def prose(rng, n):
    return " ".join(rng.choice("abcdefgh") * 2 + f"{rng.choice('aeiou')}x{chr(97 + rng.randrange(26))}ñ" for _ in range(n))


def test_measures_and_verdicts(spark):
    rng = random.Random(4)
    odd = [None, "", " \n\t ", "a", "a a", "a a a", "a a a a", "a b c a b c", "x\n\nx\n x\nx", "é|é <é>"]
    odd += [" ".join(rng.choice("ab") for _ in range(n)) for n in range(3, 40)]
    odd += [" ".join(rng.choice("abcdefghij") for _ in range(n)) for n in (200, 3000)]
    good = [prose(rng, rng.randint(100, 400)) for _ in range(200)]
    junk = [" ".join(w + "###" for w in prose(rng, 120).upper().split()) for _ in range(30)]
    texts = odd + good + junk
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, votes int")
    rows = {r["doc_id"]: r for r in weak_rules.quality_rules(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(rows[i][1:7]) == by_hand(text), text
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    n = len(odd)
    assert all(rows[i]["kept"] for i in range(n, n + len(good)))
    assert not any(rows[i]["kept"] for i in range(n + len(good), len(texts)))


def test_empty_table(spark):
    assert weak_rules.quality_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
