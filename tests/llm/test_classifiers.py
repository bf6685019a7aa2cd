"""Both classifiers on made-up documents whose labels they have not seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from bomlens.llm import cotraining, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    words = [f"word{chr(97 + i % 26)}{i}" for i in range(400)]
    docs, labels = [(9000, None, None, None, 1.0), (9001, "", "en", "s", 1.0)], []
    for i in range(900):
        own = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            own[rng.randrange(len(own))] = rng.choice(["blockhead", "nitwit"])
        text = " ".join(own if good else [w.upper() + "##" for w in own])
        docs.append((i, text, rng.choice(["en", "de"]), "s", 1.0))
        labels.append((i, int(good), int(toxic)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, score double")
    return frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), labels


def test_toxicity_of_held_out_documents(tables):
    docs, labels, known = tables
    rows = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    held = [(rows[i]["predicted"], toxic) for i, _, toxic in known if rows[i]["held_out"]]
    assert len(rows) == 902 and len(held) > 100
    assert sum(p == y for p, y in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_toxicity_is_learnt_from_all_labels(tables):
    """A network averaged over several shards finds insults in texts it has not seen."""
    docs, labels, known = tables
    net, _ = toxicity.fit(docs, labels.where("doc_id % 5 > 0"), 200)
    rows = {r["doc_id"]: r["s"] for r in toxicity.with_toxicity(docs, net, "s").collect()}
    right = [(rows[i] >= 0.5) == bool(toxic) for i, _, toxic in known if i % 5 == 0]
    assert sum(right) >= 0.95 * len(right)


def test_inflected_insults_are_known_by_their_stem(spark):
    """Each form of the made-up insult occurs in a few documents at most."""
    rng = random.Random(5)
    words = [f"{a}{b}wort{i}" for i, (a, b) in enumerate(rng.choices([*zip("bdfgklmn", "aeiouaei")], k=300))]
    docs, labels = [], []
    for i in range(900):
        own = [rng.choice(words) for _ in range(40)]
        if i % 8 == 0:
            own[rng.randrange(40)] = f"blödk{rng.choice('aeiou')}{rng.choice('mnrst')}{rng.choice('aeiou')}"
        docs.append((i, " ".join(own), "de"))
        labels.append((i, int(i % 8 == 0)))
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    scored = toxicity.toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = [(r["predicted"], int(r["doc_id"] % 8 == 0)) for r in scored.where("held_out").collect()]
    assert sum(p for p, y in held if y) >= 0.9 * sum(y for _, y in held) > 0
    assert sum(p for p, y in held if not y) <= 0.02 * len(held)


def test_scores_equal_a_plain_forward_pass():
    """The same network, one text, filter and position at a time."""
    rng = np.random.default_rng(1)
    n = toxicity.BUCKETS + toxicity.STEM_BUCKETS
    embeddings = rng.normal(0, 1, (n, 3))
    embeddings[0] = 0
    filters = [rng.normal(0, 1, (w, 3, 2)) for w in (*toxicity.WIDTHS, 1)]
    net = toxicity.TextNetwork(embeddings, filters, rng.normal(0, 1, 8), 0.3, 1.5, -0.2)
    texts = ["One two, two three", "", None, "été x", "one", "a b c d e f " * 50]
    got = net.logits(*toxicity._bucketed(pa.array(texts)))
    for text, score in zip(texts, got, strict=True):
        parts = [s.split()[0] for s in toxicity._bucketed(pa.array([text]))]
        total, k = 0.3, 0
        for i, kernel in enumerate(filters):
            ids = [0, 0, *parts[i == len(filters) - 1], 0, 0]
            for f in range(2):
                best = 0.0
                for at in range(len(ids) - len(kernel) + 1):
                    best = max(best, sum(embeddings[ids[at + j]] @ kernel[j, :, f] for j in range(len(kernel))))
                total, k = total + best * net.weights[k], k + 1
        assert score == pytest.approx(1.5 * total - 0.2)


def test_quality_of_unlabelled_documents(tables):
    docs, labels, known = tables
    rows = {r["doc_id"]: r for r in cotraining.quality_scores(docs, labels.where("doc_id < 600")).collect()}
    assert len(rows) == 902
    right = [rows[i]["kept"] == bool(good) for i, good, _ in known if i >= 600]
    assert sum(right) >= 0.95 * len(right)


def test_without_labels_or_documents(tables):
    docs, labels, _ = tables
    assert all(r["score"] == 0.5 for r in cotraining.quality_scores(docs, labels.limit(0)).collect())
    assert toxicity.toxicity_scores(docs, labels.limit(0)).count() == 902
    assert cotraining.quality_scores(docs.limit(0), labels).count() == 0
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_a_shard_holds_its_labelled_texts_in_order():
    """Made-up buckets: texts without a label, and labels without a text, are left out."""
    texts = pa.table(
        {"shard": [0, 0, 0], "doc_id": [3, 2, 1], "lang": ["en", "en", None], "words": [b"aa", b"bb", b""], "stems": [b"cc"] * 3}
    )
    labels = pa.table({"shard": [0, 0, 0], "doc_id": [1, 3, 7], "toxic": pa.array([0, 1, 1], pa.int32())})
    (docs,) = toxicity._with_labels(texts, labels)["docs"].to_pylist()
    assert [(d["doc_id"], d["toxic"], d["words"]) for d in docs] == [(1, 0, b""), (3, 1, b"aa")]
    assert toxicity._with_labels(texts, labels.slice(2)).num_rows == 0
