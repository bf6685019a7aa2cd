"""Personal data against plain patterns, and terms that disclose it.

All names, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from bomlens.llm import sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_hand(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            if accepted(kind, m[0]):
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    ranks = [r for _, r, _ in found]
    return (*[ranks.count(r) for r in range(4)], ",".join(x for _, _, x in sorted(found)))


def test_entities_match_plain_patterns(spark):
    rng = random.Random(8)
    pieces = ["a@b.cd", "@", ".", "x.y", "1.2.3.4", "300.1.1.1", "4111 1111-1111 1111", "+1 (437) 555-0689", "é\U0001f600", " ", "-", "7", "+", "@@", "a@b", "0001.2.3.4.5"]
    texts = [None, "", "4111111111111111", "+", "a@b..c", "aa@bb.cc@dd.ee"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(400)]
    texts.append("word " * 20000 + "me@site.org " + "a" * 50000 + "1" * 50000)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows = {r["doc_id"]: r for r in sanitise.personal_data_report(docs).collect()}
    for i, text in enumerate(texts):
        *counts, spans = by_hand(text) if i < len(texts) - 1 else (1, 0, 0, 0, "email:100000:100011")
        assert tuple(rows[i][1:5]) == tuple(counts), text
        assert rows[i]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_only_disclosing_terms_go(spark):
    rng = random.Random(9)
    common = [f"w{i}" for i in range(30)]
    words = lambda: " ".join(rng.choice(common) for _ in range(30))
    rows = [f"{words()} alpinist Zoë@x.org zoe@x.org 7401 {words()}" for _ in range(6)]
    rows += [f"{words()} copied{i % 2} sam@x.org" for i in range(2)] + ["rareword sam@x.org w1 w2"] * 5
    rows += [words() for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in sanitise.sanitised(docs).collect()}
    for i in range(6):
        assert "alpinist" not in out[i] and "7401" not in out[i] and "0000" in out[i]
        assert "zoe@" not in out[i] and out[i].startswith(rows[i][:20])
    assert out[8] == "rareword <email> w1 w2"  # copies are one piece of evidence
    assert all(out[i] == rows[i] for i in range(13, len(rows)))


def test_disclosing_terms_go_wherever_they_occur(spark):
    rng = random.Random(11)
    words = lambda: " ".join(f"w{rng.randint(0, 29)}" for _ in range(40))
    rows = [f"alpinist {words()} zoe@x.org {words()} alpinist" for _ in range(3)] + [words() for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in sanitise.sanitised(docs).collect()}
    for i in range(3):
        assert out[i] == rows[i].replace("alpinist", "<term>").replace("zoe@x.org", "<email>")


def test_an_entity_met_once_loses_its_terms_in_the_whole_text(spark):
    rng = random.Random(10)
    common = [f"w{i}" for i in range(30)]
    words = lambda n=40: " ".join(rng.choice(common) for _ in range(n))
    rows = [
        f"alpinist {words()} zoe@x.org {words()} alpinist {words()}",
        f"{words()} sam@x.org {words()} glazier",
        f"glazier {words()} sam@x.org {words()}",
    ]
    rows += [words() for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in sanitise.sanitised(docs).collect()}
    assert out[0] == rows[0].replace("alpinist", "<term>").replace("zoe@x.org", "<email>")
    for i in (1, 2):
        assert out[i] == rows[i].replace("glazier", "<term>").replace("sam@x.org", "<email>")


def test_empty_table(spark):
    assert sanitise.personal_data_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
