"""Licence detection: phrase places by hand, and which detections survive."""

from __future__ import annotations

import re

from bomlens.llm import licenses

TEXTS = [
    None,
    "",
    " ?! ",
    "mit license",
    "The MIT-License, the mit\nlicense! Permit license. MIT licenses",
    "Licensed under the Apache License, Version 2.0. É mit License",
    "This work is licensed under the GNU General Public License, version 3.",
    "general public license general public license",
    "SPDX-License-Identifier: Apache-2.0",
    "Licensed under CC BY-NC 4.0.",
    "Das ist mit Lizenz und cc by hand",
    "word " * 3000 + "MIT License " * 300,
]


def by_hand(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    found = []
    for phrase, label in licenses.PHRASES:
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    starts = [i for i, _ in found]
    labels = ",".join(sorted({x for _, x in found}))
    return len(words), len(found), min(starts, default=None), max(starts, default=None), labels


def test_phrases_and_labels(spark):
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, labels string"
    )
    rows = {r["doc_id"]: r for r in licenses.detect_licenses(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert tuple(r[1:6]) == by_hand(text), text
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == (r["labels"] != "")
    assert rows[5]["labels"] == "apache,apache-2.0,mit"
    # The name inside the grant, and the unversioned name, are suppressed.
    assert [tuple(d) for d in rows[6]["detections"]] == [(3, 12, "gpl-3.0")]
    assert rows[8]["labels"] == "apache-2.0" and rows[8]["score"] == 1.0
    assert rows[9]["labels"] == "cc-by-nc"


def matches(pattern):
    """All texts that a signature of plain words, (?:a|b), [ab] and ? matches."""

    def choice(at):
        found, own = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, own, at = found + own, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                piece, at = choice(at + 3)
                at += 1
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                piece, at = list(pattern[at + 1 : end].replace("1-4", "1234")), end + 1
            else:
                piece, at = [pattern[at]], at + 1
            if pattern[at : at + 1] == "?":
                piece, at = ["", *piece], at + 1
            own = [a + b for a in own for b in piece]
        return found + own, at

    return choice(0)[0]


def test_every_match_passes_its_own_gate():
    for label, keywords, _, pattern in licenses.RULES:
        for text in matches(pattern.removesuffix("(?![^ ])")):
            assert re.fullmatch(pattern, text), (label, text)
            assert set(keywords) & set(text.split()) and re.search(licenses.HINTS, text), (label, text)


def test_each_signature_alone_gives_its_label(spark):
    tags = {(label, f"SPDX-License-Identifier: {text}") for label, _, spdx, _ in licenses.LICENSES for text in matches(spdx)}
    names = {("agpl-3.0", "AGPLv3"), ("bsd-2-clause", "FreeBSD License"), ("beerware", "Beerware License")}
    cases = sorted(tags | names | {("qpl-1.0", "Q Public License"), ("gpl-2.0", "SPDX-License-Identifier: GPL-2.0-only")})
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.detect_licenses(docs).collect()}
    assert [(found[i], t) for i, (_, t) in enumerate(cases)] == cases


def test_a_phrase_ends_with_its_word(spark):
    """U+0085 is a line mark, but part of a word here; a server's version is no licence."""
    texts = ["mit license\u0085", "mit license\u2028 x", "mit license", "We run Apache 2.4", "under Apache 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_base"], r["labels"]) for r in licenses.detect_licenses(docs).collect()}
    assert found == {0: (0, ""), 1: (0, ""), 2: (1, "mit"), 3: (0, ""), 4: (0, "apache-2.0")}


def test_hundreds_of_rules_compile():
    assert len(licenses.RULES) > 200
    assert all(re.compile(r[3]) for r in licenses.RULES)


def test_empty_table(spark):
    assert licenses.detect_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
