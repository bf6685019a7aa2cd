"""Phrase fingerprints against plain parses of made-up texts."""

from __future__ import annotations

import random

import pytest

from bomlens.llm import phrase_prints


def phrases(data):
    """The parse with the phrases themselves."""
    found, begin = [], 0
    for end in range(1, len(data) + 1):
        if data[begin:end] not in found:
            found.append(data[begin:end])
            begin = end
    return found


def overlap(a, b):
    a, b = set(phrases(a.encode())), set(phrases(b.encode()))
    return len(a & b) / len(a | b)


def text_of(rng, n):
    return "".join(rng.choice(["ab", "the ", "ö", "in a ", "\n", "x", "y", "z", "qu", "\U0001f600"]) for _ in range(n))


def test_versions_are_parsed_as_if_alone():
    rng = random.Random(1)
    texts = [text_of(rng, n).encode() for n in (0, 1, 2, 50, 400)] + [b"a" * 300]
    for text in texts:
        versions = [text[: rng.randint(0, len(text))] + other for other in texts]
        for data, ends in zip([text, *versions], phrase_prints.phrase_ends(text, *versions), strict=True):
            assert [data[i:j] for i, j in zip([0, *ends], ends)] == phrases(data)


def test_likeness_estimates_the_overlap():
    rng = random.Random(2)
    for _ in range(20):
        a = text_of(rng, 600)
        b = a[: rng.randint(0, len(a))] + text_of(rng, 300)
        near = phrase_prints.likeness(*[[phrase_prints.fingerprints(t)[0]] for t in (a, b)])[0]
        assert near == pytest.approx(overlap(a, b), abs=0.2)
    one, none = phrase_prints.fingerprints("a", None)
    assert phrase_prints.likeness([one, one, none], [one, none, none]).tolist() == [1, 0, 1]


def test_table_of_texts(spark):
    schema = "text string, fingerprint int"
    assert phrase_prints.document_prints(spark.createDataFrame([], schema)).isEmpty()
    rows = [("abc abc", 1), ("abc abc", 2), (None, 3), ("", 4), ("x" * 100_000, 5)]
    found = phrase_prints.document_prints(spark.createDataFrame(rows, schema)).collect()
    assert [r["fingerprint"] for r in found] == [phrase_prints.fingerprints(t)[0] for t, _ in rows]
    assert found[0] == found[1] and found[2]["fingerprint"] == ""
