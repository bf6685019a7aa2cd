"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters of several widths slide over them
and each keeps its strongest response anywhere in the text (max pooling), so
one insult in a long document counts as much as in a short one. One more set
of filters looks at how words begin, which insults keep when they are
inflected, as they often are outside English.

The network learns from all labelled documents. They are dealt to shards; each
task trains the network on its shard for some epochs, and what the shards
learnt is averaged, several times over. The network then scores every document
in parallel.

The score depends on the text alone. What counts as toxic can be stricter
in one language than in another: the decision threshold is calibrated by
language on held-back documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.llm.frames import near_ids, small_batches
from bomlens.llm.words import ALPHANUMERIC, hash_words, text_slices
from bomlens.staging import materialize

#: Hash buckets of words; those of word stems, their first bytes, follow.
BUCKETS = 1 << 15
STEM_BUCKETS = 1 << 16
STEM_BYTES = 5
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 16
#: Times that several shards average what they learnt, over all epochs.
ROUNDS = 4
#: Labelled documents of a shard, about.
SHARD_DOCS = 5_000
#: Embeddings that one task averages.
EMBEDDINGS_AT_A_TIME = 4096
#: A word needs this many training documents to get an embedding.
MIN_WORD_DOCS = 5
#: Calibration documents a language needs for a threshold of its own.
MIN_LANGUAGE_DOCS = 100
_GAP = max(WIDTHS) - 1


@dataclass(frozen=True)
class Sequence:
    """Buckets of several texts in a row, with gaps of 0 between texts so
    that no filter sees two of them; text ``i`` begins at ``begins[i]``."""

    ids: np.ndarray
    begins: np.ndarray

    def split(self) -> list[np.ndarray]:
        ends = np.append(self.begins[1:], len(self.ids) - _GAP)
        return [self.ids[b + _GAP : e] for b, e in zip(self.begins, ends, strict=True)]


def _spaced(ids: np.ndarray, bounds: np.ndarray) -> Sequence:
    counts = np.diff(bounds)
    begins = bounds[:-1] + _GAP * np.arange(len(counts))
    out = np.zeros(len(ids) + _GAP * (len(counts) + 1), np.int32)
    out[np.arange(len(ids)) + np.repeat(begins + _GAP - bounds[:-1], counts)] = ids
    return Sequence(out, begins)


def _joined(texts: list[np.ndarray]) -> Sequence:
    bounds = np.cumsum([0] + [len(t) for t in texts])
    return _spaced(np.concatenate(texts), bounds)


def _bucketed(texts: pa.Array) -> tuple[Sequence, Sequence]:
    """The words and the word stems of all texts."""
    words = hash_words(texts, ALPHANUMERIC)
    ids = words.hashes % np.uint64(BUCKETS - 1) + np.uint64(1)
    codes = np.append(ALPHANUMERIC[words.data], np.zeros(STEM_BYTES, np.uint64))
    total = np.zeros(len(words.starts), np.uint64)
    for k in range(STEM_BYTES):
        at = words.starts + k
        total = total * np.uint64(0x9E3779B97F4A7C13) + np.where(at < words.ends, codes[at], np.uint64(0))
    stems = (total >> np.uint64(40)) % np.uint64(STEM_BUCKETS) + np.uint64(BUCKETS)
    return _spaced(ids, words.bounds), _spaced(stems, words.bounds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class TextNetwork:
    """Embeddings, filters (one set per width, the last for word stems) and
    the output layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def responses(self, ids: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        """Each filter's response at each position of ``ids``."""
        span = len(ids) - len(kernel) + 1
        used = self.embeddings[: ids.max(initial=0) + 1]
        total = (used @ kernel[0])[ids[:span]]
        for k in range(1, len(kernel)):
            total += (used @ kernel[k])[ids[k : k + span]]
        return total

    def inputs(self, words: Sequence, stems: Sequence) -> list[tuple[np.ndarray, Sequence]]:
        return list(zip(self.filters, [words] * len(WIDTHS) + [stems], strict=True))

    def logits(self, words: Sequence, stems: Sequence) -> np.ndarray:
        if not len(words.begins):
            return np.empty(0)
        pooled = np.hstack(
            [
                np.maximum.reduceat(self.responses(text.ids, kernel), text.begins, axis=0)
                for kernel, text in self.inputs(words, stems)
            ]
        )
        return self.slope * (np.maximum(pooled, 0) @ self.weights + self.bias) + self.shift


@dataclass
class Progress:
    """What training has reached: embeddings, filters, weights and bias, and
    for each of them the squared gradients so far."""

    values: list[np.ndarray]
    squares: list[np.ndarray]

    def network(self) -> TextNetwork:
        embeddings, *filters, weights, bias = self.values
        return TextNetwork(embeddings, filters, weights, float(bias[0]))

    def dense(self) -> np.ndarray:
        """All but the embeddings, in a row."""
        return np.concatenate([x.ravel() for x in (*self.values[1:], *self.squares[1:])])

    def set_dense(self, row: np.ndarray) -> None:
        at = 0
        for x in (*self.values[1:], *self.squares[1:]):
            x[...] = row[at : at + x.size].reshape(x.shape)
            at += x.size


def beginning(counts: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> Progress:
    """A network before training. ``counts`` has the documents of either label
    that hold each bucket, ``sizes`` all documents of either label."""
    rates = (counts + 1) / (np.maximum(1, sizes)[:, None] + 2)
    embeddings = rng.normal(0, 0.1, (counts.shape[1], DIMENSIONS))
    # The first dimension starts from how much likelier a word is in toxic text.
    embeddings[:, 0] = np.log(rates[1] / rates[0]) / 2
    embeddings[~_known(counts)] = 0
    filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in (*WIDTHS, 1)]
    for kernel in filters:
        kernel[:, 0, : FILTERS // 2] = np.abs(kernel[:, 0, : FILTERS // 2]) + 0.3
    values = [embeddings, *filters, rng.normal(0.2, 0.1, FILTERS * len(filters)), np.array([-1.0])]
    return Progress(values, [np.full(x.shape, 1e-2) for x in values])


def _known(counts: np.ndarray) -> np.ndarray:
    known = counts.sum(axis=0) >= MIN_WORD_DOCS
    known[0] = False
    return known


def train(
    progress: Progress,
    docs: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    known: np.ndarray,
    epochs: int,
    rng: np.random.Generator,
) -> None:
    """Take ``progress`` further by gradient steps (Adagrad) on the buckets of
    words and word stems of each text, and its label."""
    net, held, bias, rate = progress.network(), progress.squares, progress.values[-1], 0.05

    def step(parameter: np.ndarray, squares: np.ndarray, gradient: np.ndarray) -> None:
        squares += gradient**2
        parameter -= rate * gradient / np.sqrt(squares)

    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            texts = [_joined([docs[i][part] for i in chosen]) for part in range(2)]
            best, at = [], []
            for kernel, text in net.inputs(*texts):
                found = net.responses(text.ids, kernel)
                ends = np.append(text.begins[1:], len(found))
                where = np.array(
                    [b + found[b:e].argmax(axis=0) for b, e in zip(text.begins, ends, strict=True)]
                )
                best.append(np.take_along_axis(found, where, axis=0))
                at.append(where)
            pooled = np.maximum(np.hstack(best), 0)
            error = (_logistic(pooled @ net.weights + net.bias) - labels[chosen]) / len(chosen)
            back = error[:, None] * net.weights * (pooled > 0)
            parts = []
            for w, (kernel, text) in enumerate(net.inputs(*texts)):
                own = back[:, w * FILTERS : (w + 1) * FILTERS]
                gradient = np.zeros_like(kernel)
                for k in range(len(kernel)):
                    ids = text.ids[at[w] + k]
                    gradient[k] = np.einsum("nf,nfd->df", own, net.embeddings[ids])
                    parts.append((ids.ravel(), (own[:, :, None] * kernel[k].T).reshape(-1, DIMENSIONS)))
                step(kernel, held[1 + w], gradient + 1e-5 * kernel)
            step(net.weights, held[-2], pooled.T @ error + 1e-5 * net.weights)
            step(bias, held[-1], error.sum())
            net.bias = float(bias[0])
            touched, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            gradient = np.zeros((len(touched), DIMENSIONS))
            np.add.at(gradient, place, np.concatenate([p[1] for p in parts]))
            gradient[~known[touched]] = 0
            held[0][touched] += gradient**2
            net.embeddings[touched] -= rate * gradient / np.sqrt(held[0][touched])


def fit_line(x: np.ndarray, y: np.ndarray, n: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Slope and shift that turn ``x`` into calibrated log odds of ``y``; each
    point counts ``n`` times."""
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = _logistic(slope * x + shift)
        g = np.array([(n * (p - y) * x).sum() + 1e-3 * (slope - 1), (n * (p - y)).sum()])
        w = n * (p * (1 - p) + 1e-6)
        h = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum()]])
        move = np.linalg.solve(h + 1e-6 * np.eye(2), g)
        slope, shift = slope - float(np.clip(move[0], -1, 1)), shift - float(np.clip(move[1], -1, 1))
    return max(slope, 1e-3), shift


def language_thresholds(
    scores: np.ndarray, labels: np.ndarray, languages: list[str | None], n: np.ndarray
) -> dict[str, float]:
    """For each language with enough calibration documents, the threshold
    with the best F1; ties go to the one nearest 0.5. Each score counts ``n`` times."""
    out = {}
    own = np.array([x or "" for x in languages])
    for language in np.unique(own):
        mine = own == language
        s, y, m = scores[mine], labels[mine], n[mine]
        if not language or m.sum() < MIN_LANGUAGE_DOCS or len(np.unique(y)) < 2:
            continue
        tries = np.linspace(0.05, 0.95, 19)
        f1 = [2 * (m * y)[s >= t].sum() / max(1, m[s >= t].sum() + (m * y).sum()) for t in tries]
        best = max(range(len(tries)), key=lambda k: (round(f1[k], 9), -abs(tries[k] - 0.5)))
        out[str(language)] = float(round(tries[best], 2))
    return out


def _spelled_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The buckets of each text, in two bytes each; those of stems without their offset."""
    for batch in batches:
        for part in text_slices(batch):
            words, stems = _bucketed(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("lang"),
                    pa.array([x.astype(np.uint16).tobytes() for x in words.split()], pa.binary()),
                    pa.array([(np.unique(x) - BUCKETS).astype(np.uint16).tobytes() for x in stems.split()], pa.binary()),
                ],
                ["doc_id", "lang", "words", "stems"],
            )


SHARD_FIELDS = {
    "doc_id": pa.int64(), "toxic": pa.int32(), "lang": pa.string(), "words": pa.binary(), "stems": pa.binary()
}


def _with_labels(texts: pa.Table, labels: pa.Table) -> pa.Table:
    """The labelled texts of a shard in one row, in an order of their own."""
    toxic = dict(zip(labels["doc_id"].to_pylist(), labels["toxic"].to_pylist(), strict=True))
    docs = [r | {"toxic": toxic[r["doc_id"]]} for r in texts.drop_columns(["shard"]).to_pylist() if r["doc_id"] in toxic]
    docs.sort(key=lambda r: (r["doc_id"], r["lang"] is not None, r["lang"] or "", r["words"], r["stems"]))
    return pa.table({"docs": pa.array([docs] if docs else [], pa.list_(pa.struct(list(SHARD_FIELDS.items()))))})


Shard = tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, list[str | None]]


def _shards(batches: Iterable[pa.RecordBatch], held_back: bool) -> Iterator[Shard]:
    """Buckets, labels and languages of each shard: of every fifth document,
    which is held back to calibrate, or of the others."""
    for batch in batches:
        for docs in batch.column("docs"):
            rows = [r for i, r in enumerate(docs.as_py()) if (i % 5 == 4) == held_back]
            words, stems = (
                [np.frombuffer(r[part], np.uint16).astype(np.int32) for r in rows] for part in ("words", "stems")
            )
            ids = [(w, s + BUCKETS) for w, s in zip(words, stems, strict=True)]
            yield ids, np.array([r["toxic"] for r in rows], float), [r["lang"] for r in rows]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each bucket; bucket 0 has them all."""
    for docs, labels, _ in _shards(batches, held_back=False):
        counts = np.zeros((2, BUCKETS + STEM_BUCKETS), np.int64)
        for ids, label in zip(docs, labels, strict=True):
            counts[int(label), np.unique(np.concatenate(ids))] += 1
        counts[:, 0] = (labels == 0).sum(), (labels == 1).sum()
        used = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "fine", "toxic"]
        )


def _round(shards: DataFrame, progress: Progress, known: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Train on every shard from ``progress`` on, and average what they reach: an
    embedding over the shards that moved it, all else over all shards."""
    sent = shards.sparkSession.sparkContext.broadcast((progress, known, rng))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, usable, draws = sent.value
        for docs, labels, _ in _shards(batches, held_back=False):
            own = deepcopy(start)
            if docs:
                train(own, docs, labels, usable, epochs, deepcopy(draws))
            moved = np.flatnonzero((own.squares[0] != start.squares[0]).any(axis=1))
            parts, rows, values = [-1], [b""], [own.dense().tobytes()]
            for part in np.unique(moved // EMBEDDINGS_AT_A_TIME):
                at = moved[moved // EMBEDDINGS_AT_A_TIME == part]
                parts.append(int(part))
                rows.append(at.tobytes())
                values.append(np.hstack([own.values[0][at], own.squares[0][at]]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array(rows, pa.binary()), pa.array(values, pa.binary())],
                ["part", "rows", "value"],
            )

    def average(found: pa.Table) -> pa.Table:
        # In an order of their own, so that reruns add up alike.
        pairs = sorted(zip(found["rows"].to_pylist(), found["value"].to_pylist(), strict=True))
        if found["part"][0].as_py() < 0:
            rows, mean = b"", np.mean([np.frombuffer(v) for _, v in pairs], axis=0)
        else:
            at = np.concatenate([np.frombuffer(r, np.int64) for r, _ in pairs])
            rows, place, n = np.unique(at, return_inverse=True, return_counts=True)
            mean = np.zeros((len(rows), 2 * DIMENSIONS))
            np.add.at(mean, place, np.concatenate([np.frombuffer(v).reshape(-1, 2 * DIMENSIONS) for _, v in pairs]))
            rows, mean = rows.tobytes(), mean / n[:, None]
        return pa.table({"part": found["part"][:1], "rows": [rows], "value": [mean.tobytes()]})

    kind = "part int, rows binary, value binary"
    for row in shards.mapInArrow(learn, kind).groupBy("part").applyInArrow(average, kind).collect():
        value = np.frombuffer(row["value"])
        if row["part"] < 0:
            progress.set_dense(value)
        else:
            at = np.frombuffer(row["rows"], np.int64)
            progress.values[0][at], progress.squares[0][at] = np.hsplit(value.reshape(-1, 2 * DIMENSIONS), 2)
    sent.destroy()


def _calibrate(shards: DataFrame, net: TextNetwork, digits: int) -> dict[str, float]:
    """Calibrate ``net`` on all documents held back; the thresholds by language.
    Only counts by language, label and log odds, rounded to ``digits``, are gathered."""
    model = shards.sparkSession.sparkContext.broadcast(net)

    def raw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, labels, languages in _shards(batches, held_back=True):
            odds = [model.value.logits(*[_joined([part]) for part in d])[0] for d in docs]
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages, pa.string()), pa.array(labels), pa.array(odds, pa.float64())],
                ["lang", "toxic", "odds"],
            )

    found = (
        shards.mapInArrow(raw, "lang string, toxic double, odds double")
        .groupBy("lang", "toxic", F.round("odds", digits).alias("odds"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("lang", "toxic", "odds")
        .collect()
    )
    y, odds, n = (np.array([r[c] for r in found], float) for c in ("toxic", "odds", "n"))
    if len(np.unique(y)) < 2:
        return {}
    net.slope, net.shift = fit_line(odds, y, n)
    return language_thresholds(_logistic(net.slope * odds + net.shift), y, [r["lang"] for r in found], n)


def fit(docs: DataFrame, labels: DataFrame, shard_docs: int = SHARD_DOCS) -> tuple[TextNetwork, dict[str, float]]:
    """A calibrated network and the thresholds by language, from all labelled
    documents. A fifth of them is held back to calibrate."""
    small_batches(docs.sparkSession)
    labelled = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where("doc_id is not null and toxic in (0, 1)")
        .dropDuplicates(["doc_id"])
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")
    )
    found = texts.select("doc_id").join(labelled, "doc_id").groupBy("toxic").count()
    sizes = {r["toxic"]: r["count"] for r in found.collect()}
    if len(sizes) < 2:
        # One class only: nothing to learn, every text gets the base rate.
        empty = TextNetwork(
            np.zeros((BUCKETS + STEM_BUCKETS, 1)),
            [np.zeros((w, 1, 1)) for w in (*WIDTHS, 1)],
            np.zeros(len(WIDTHS) + 1),
            0.0,
        )
        empty.shift = 0.0 if not sizes else (5.0 if 1 in sizes else -5.0)
        return empty, {}
    n_shards = -(-sum(sizes.values()) // shard_docs)
    # Texts are spelled out where they are read and meet their labels in their
    # shard, so that only buckets are shuffled, and only once.
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).alias("shard")
    spelled = near_ids(texts, labelled).mapInArrow(
        _spelled_out, "doc_id long, lang string, words binary, stems binary"
    )
    shards = materialize(
        spelled.select(shard, "*")
        .groupBy("shard")
        .cogroup(labelled.select(shard, "*").groupBy("shard"))
        .applyInArrow(
            _with_labels, "docs array<struct<doc_id: long, toxic: int, lang: string, words: binary, stems: binary>>"
        )
    )
    counts = np.zeros((2, BUCKETS + STEM_BUCKETS))
    held_by = shards.mapInArrow(_count, "bucket long, fine long, toxic long").groupBy("bucket")
    for r in held_by.agg(F.sum("fine").alias("fine"), F.sum("toxic").alias("toxic")).collect():
        counts[:, r["bucket"]] = r["fine"], r["toxic"]
    rng = np.random.default_rng(7)
    progress = beginning(counts, counts[:, 0].copy(), rng)
    rounds = 1 if n_shards == 1 else ROUNDS
    for _ in range(rounds):
        _round(shards, progress, _known(counts), EPOCHS // rounds, rng)
        rng = np.random.default_rng(rng.integers(1 << 32))
    net = progress.network()
    return net, _calibrate(shards, net, 12 if n_shards == 1 else 3)


def with_toxicity(docs: DataFrame, net: TextNetwork, name: str) -> DataFrame:
    """``docs`` plus the column ``name``: how likely the text is toxic, 0 to 1.
    Null and empty texts get the score of a text without any known word."""
    model = docs.sparkSession.sparkContext.broadcast(net)

    def score(texts: pa.Array) -> pa.Array:
        parts = [np.empty(0)]
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            parts.append(_logistic(model.value.logits(*_bucketed(part.column("text")))))
        return pa.array(np.concatenate(parts))

    return docs.withColumn(name, F.arrow_udf(score, "double")(F.col("text").cast("string")))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, score, predicted, toxic) of every document.

    Labels are learnt only from documents whose id's CRC-32 does not divide
    by ``folds``; ``held_out`` marks the others. ``predicted`` is 1 from a
    score of 0.5; ``toxic`` applies the language's own threshold.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    net, thresholds = fit(docs, labels.where(fold != 0))
    cut = F.lit(0.5)
    for language, threshold in sorted(thresholds.items()):
        cut = F.when(F.col("lang") == language, threshold).otherwise(cut)
    scored = with_toxicity(docs.select("doc_id", "text", "lang"), net, "score")
    return scored.select(
        "doc_id",
        (fold == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= cut).alias("toxic"),
    )
