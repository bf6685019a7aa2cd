"""Document quality by co-training two views of a page.

One classifier reads the text's words, the other the page's metadata (source,
language, size and layout). Each is seeded from labelled documents. In every
round each view labels, over the whole corpus, the documents it is sure of,
and the other view learns from those labels; so either profits from what only
the other can see. In the end both views are calibrated, combined, and score
every document.

Both classifiers are naive Bayes, so all that a round gathers is a table of
counts per feature and class. Its size is fixed by the number of feature
buckets, however many documents it sums up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.llm.frames import free_name, small_batches
from bomlens.llm.toxicity import fit_line
from bomlens.llm.words import SPACED, hash_words, text_slices

WORD_BUCKETS = 1 << 16
#: Bins of each metadata feature.
BINS = 64
ROUNDS = 2
#: A view labels the documents it gives at least this probability.
CONFIDENCE = 0.95
#: Labelled documents the seeds and the calibration use, at most.
MAX_LABELLED_DOCS = 10_000
#: Documents below this score are rejected.
MIN_SCORE = 0.5
TEXT, PAGE = 0, 1

_KINDS = np.full(256, 5, np.uint8)
_KINDS[[*range(65, 91)]] = 0
_KINDS[[*range(97, 123)]] = 1
_KINDS[[*range(48, 58)]] = 2
_KINDS[[0x20, *range(9, 14)]] = 3
_KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4


def _hashed_bins(names: pa.Array) -> np.ndarray:
    """A bin per name; null has one of its own."""
    distinct = pc.dictionary_encode(pc.cast(names, pa.string()))
    words = [0 if n is None else 1 + sum(n.encode()) * 31 % 61 for n in distinct.dictionary.to_pylist()]
    codes = pc.fill_null(distinct.indices, len(words)).to_numpy(zero_copy_only=False)
    return np.array([*words, 0])[codes]


def views(part: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """The features of each document of ``part`` (text, source, lang): its
    distinct word buckets, and a row of metadata features."""
    words = hash_words(part.column("text"), SPACED)
    buckets = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    texts = [np.unique(buckets[b:e]) for b, e in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    kinds = _KINDS[words.data]
    counts = []
    for kind in range(6):
        sums = np.concatenate(([0], np.cumsum(kinds == kind)))
        counts.append(sums[words.offsets[1:]] - sums[words.offsets[:-1]])
    upper, lower, digit, blank, mark, _ = counts
    size = np.diff(words.offsets)
    n_words = np.diff(words.bounds)
    lines = np.concatenate(([0], np.cumsum(words.data == 10)))
    n_lines = lines[words.offsets[1:]] - lines[words.offsets[:-1]]
    share = lambda a, b: np.minimum(BINS - 1, (BINS * np.sqrt(a / np.maximum(b, 1)))).astype(int)
    scale = lambda a: np.minimum(BINS - 1, 3 * np.log2(1 + a)).astype(int)
    page = [
        _hashed_bins(part.column("source")),
        _hashed_bins(part.column("lang")),
        scale(size),
        scale(n_words / (1 + n_lines)),
        scale(size / np.maximum(1, n_words)),
        share(upper, upper + lower),
        share(digit, size),
        share(mark, size),
        share(blank, size),
        share(np.array([len(t) for t in texts]), n_words),
    ]
    return texts, np.stack(page, axis=1) + BINS * np.arange(len(page))


N_PAGE_FEATURES = 10


@dataclass
class View:
    """Naive Bayes over buckets, with calibrated log odds."""

    counts: np.ndarray
    docs: np.ndarray = field(default_factory=lambda: np.zeros(2))
    slope: float = 1.0
    shift: float = 0.0

    def weights(self) -> np.ndarray:
        """Log odds of good quality for each bucket."""
        rates = (self.counts + 0.5) / (self.docs[:, None] + 1)
        return np.log(rates[1] / rates[0])

    def learn(self, features: list[np.ndarray], labels: np.ndarray) -> None:
        for label in (0, 1):
            own = [f for f, y in zip(features, labels, strict=True) if y == label]
            if own:
                self.counts[label] += np.bincount(np.concatenate(own), minlength=self.counts.shape[1])
                self.docs[label] += len(own)


def _evidence(weights: np.ndarray, features: Iterable[np.ndarray]) -> np.ndarray:
    """The sum of a document's log odds, damped by how many there are."""
    return np.array([weights[f].sum() / np.sqrt(max(1, len(f))) for f in features])


@dataclass
class QualityModel:
    """Both views, and how much each counts in the combined score."""

    text: View
    page: View
    mix: np.ndarray

    def log_odds(self, part: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        texts, pages = views(part)
        odds = [
            v.slope * _evidence(v.weights(), f) + v.shift
            for v, f in ((self.text, texts), (self.page, list(pages)))
        ]
        return texts, pages, np.stack(odds, axis=1) if len(texts) else np.empty((0, 2))


def _calibrated(model: QualityModel, texts: list, pages: np.ndarray, labels: np.ndarray) -> None:
    """Fit slopes, shifts and the mix on documents the seeds did not see."""
    odds = []
    for view, features in ((model.text, texts), (model.page, list(pages))):
        raw = _evidence(view.weights(), features)
        view.slope, view.shift = fit_line(raw, labels)
        odds.append(np.clip(view.slope * raw + view.shift, -12, 12))
    x = np.column_stack([*odds, np.ones(len(labels))])
    mix = np.array([0.5, 0.5, 0.0])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ mix, -30, 30)))
        h = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.eye(3)
        move = np.linalg.solve(h, x.T @ (p - labels) + mix - np.array([0.5, 0.5, 0.0]))
        mix -= np.clip(move, -0.5, 0.5)
        if np.abs(move).max() < 1e-6:
            break
    model.mix = np.maximum(mix, [0, 0, -np.inf])


def _pseudo_labels(model) -> Callable:
    """Sums up, per partition, what each view teaches the other."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = np.log(CONFIDENCE / (1 - CONFIDENCE))
        learnt = [View(np.zeros((2, WORD_BUCKETS))), View(np.zeros((2, BINS * N_PAGE_FEATURES)))]
        for batch in batches:
            for part in text_slices(batch):
                texts, pages, odds = model.value.log_odds(part)
                for view, teacher, features in ((TEXT, PAGE, texts), (PAGE, TEXT, list(pages))):
                    sure = np.flatnonzero(np.abs(odds[:, teacher]) >= cut)
                    learnt[view].learn([features[i] for i in sure], odds[sure, teacher] > 0)
        for kind, view in enumerate(learnt):
            table = np.column_stack([view.counts, view.docs])  # the last bucket counts documents
            label, bucket = np.nonzero(table)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(label), kind, np.int32)),
                    pa.array(label.astype(np.int32)),
                    pa.array(bucket.astype(np.int32)),
                    pa.array(table[label, bucket].astype(np.int64)),
                ],
                ["view", "label", "bucket", "n"],
            )

    return count


def _labelled_rows(docs: DataFrame, labels: DataFrame, max_docs: int) -> list:
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts, pages = views(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("quality"),
                        pa.array([t.astype(np.int32).tobytes() for t in texts], pa.binary()),
                        pa.array([p.astype(np.int32).tobytes() for p in pages], pa.binary()),
                    ],
                    ["doc_id", "quality", "text", "page"],
                )

    picked = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
        .where("doc_id is not null and quality in (0, 1)")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    rows = (
        _inputs(docs)
        .join(F.broadcast(picked), "doc_id")
        .mapInArrow(features, "doc_id long, quality int, text binary, page binary")
        .collect()
    )
    return sorted(rows, key=lambda r: r["doc_id"])


def _inputs(docs: DataFrame) -> DataFrame:
    """The columns the views read; a missing source or language is null."""
    has = {c.lower() for c in docs.columns}
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *[
            (F.col(c) if c in has else F.lit(None)).cast("string").alias(c)
            for c in ("source", "lang")
        ],
    )


def co_train(
    docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, max_docs: int = MAX_LABELLED_DOCS
) -> QualityModel | None:
    """Fit both views; None unless the labels hold both classes.

    Of at most ``max_docs`` labelled documents (an even pick by the hash of
    the id) two thirds seed the views and the others calibrate them. Pseudo-
    labels come from all of ``docs``.
    """
    rows = _labelled_rows(docs, labels, max_docs)
    y = np.array([r["quality"] for r in rows], float)
    held = np.random.default_rng(7).random(len(rows)) < 1 / 3
    if len(np.unique(y[~held])) < 2 or len(np.unique(y[held])) < 2:
        return None
    texts = [np.frombuffer(r["text"], np.int32) for r in rows]
    pages = np.stack([np.frombuffer(r["page"], np.int32) for r in rows])
    seeds, checks = np.flatnonzero(~held), np.flatnonzero(held)

    def seeded() -> QualityModel:
        model = QualityModel(
            View(np.zeros((2, WORD_BUCKETS))), View(np.zeros((2, BINS * N_PAGE_FEATURES))), np.ones(3)
        )
        model.text.learn([texts[i] for i in seeds], y[seeds])
        model.page.learn([pages[i] for i in seeds], y[seeds])
        return model

    model = seeded()
    _calibrated(model, [texts[i] for i in checks], pages[checks], y[checks])
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)
        taught = (
            _inputs(docs)
            .mapInArrow(_pseudo_labels(shared), "view int, label int, bucket int, n long")
            .groupBy("view", "label", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()  # one row per feature bucket and class at most
        )
        model = seeded()
        view, label, bucket, n = (taught.column(c).to_numpy() for c in taught.column_names)
        for kind, own in ((TEXT, model.text), (PAGE, model.page)):
            table = np.zeros((2, own.counts.shape[1] + 1))
            mine = view == kind
            table[label[mine], bucket[mine]] = n[mine]
            own.counts += table[:, :-1]
            own.docs += table[:, -1]
        _calibrated(model, [texts[i] for i in checks], pages[checks], y[checks])
    return model


def with_quality(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """``docs`` plus the column ``name``, a struct of ``score`` (how likely
    the document is good, 0 to 1) and each view's own probability, ``text``
    and ``page``.

    ``docs`` needs ``doc_id`` and ``text`` and may have ``source`` and
    ``lang``; ``labels`` has ``doc_id`` and ``quality`` (0 or 1, other values
    are ignored). Null and empty texts are scored by their metadata alone.
    Without labels of both classes nothing can be told and all scores are
    0.5.
    """
    kind = "struct<score:double,text:double,page:double>"
    small_batches(docs.sparkSession)
    model = co_train(docs, labels)
    if model is None:
        half = F.lit(0.5)
        return docs.withColumn(name, F.struct(half.alias("score"), half.alias("text"), half.alias("page")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, sources, languages], ["text", "source", "lang"])
        parts = [np.empty((0, 3))]
        for part in text_slices(batch):
            odds = np.clip(shared.value.log_odds(part)[2], -12, 12)
            both = odds @ shared.value.mix[:2] + shared.value.mix[2]
            parts.append(1 / (1 + np.exp(-np.column_stack([both, odds]))))
        columns = [pa.array(c) for c in np.concatenate(parts).T]
        return pa.StructArray.from_arrays(columns, ["score", "text", "page"])

    has = {c.lower() for c in docs.columns}
    inputs = [F.col(c).cast("string") if c in has else F.lit(None).cast("string") for c in ("source", "lang")]
    return docs.withColumn(name, F.arrow_udf(score, kind)(F.col("text").cast("string"), *inputs))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, text_score, page_score, kept) of every document."""
    scored = with_quality(docs.select("doc_id", "text", "source", "lang"), labels, "quality")
    return scored.select(
        "doc_id",
        "quality.score",
        F.col("quality.text").alias("text_score"),
        F.col("quality.page").alias("page_score"),
        (F.col("quality.score") >= MIN_SCORE).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents scored below ``MIN_SCORE``."""
    name = free_name(docs, "quality")
    return (
        with_quality(docs, labels, name)
        .where(F.col(name)["score"] >= MIN_SCORE)
        .select(*docs.columns)
    )
