"""Benchmark decontamination: find test passages inside training texts.

The benchmark's word windows (ten consecutive words, case and punctuation
ignored) become a set of hashes that every task gets by broadcast. Each
training text is scanned once, window by window; hits are verified word by
word against the benchmark text. A benchmark with more windows than
``MAX_BROADCAST_WINDOWS`` is not broadcast: its windows are then joined with
those of the documents by hash, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.llm.frames import free_name, small_batches, with_row_key
from bomlens.llm.words import ALPHANUMERIC, Words, hash_words, text_slices, windows

WINDOW_WORDS = 10
#: What a word is, for the functions that take a pattern.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: About 100 MB with the texts they come from.
MAX_BROADCAST_WINDOWS = 1_000_000
SPANS = "array<struct<start:int,end:int>>"
HITS = f"n_words long, spans {SPANS}, items array<string>, rest string"


def _item_windows(words: Words, i: int, length: int) -> tuple[np.ndarray, int]:
    own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
    size = min(length, len(own))
    return (windows(own, size) if size else np.empty(0, np.uint64)), size


def _spelled(words: Words, at: int, size: int) -> bytes:
    """The words at ``at`` in lower case, joined by single spaces."""
    return b" ".join(
        words.data[s:e].tobytes() for s, e in zip(words.starts[at : at + size], words.ends[at : at + size])
    ).translate(_LOWER)


_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class BenchmarkIndex:
    """The windows of all benchmark items, by length and hash."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], length: int):
        self.item_ids = item_ids
        words = hash_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
        found: dict[int, dict[int, list[tuple[bytes, int]]]] = {}
        for i in range(len(texts)):
            hashes, size = _item_windows(words, i, length)
            for k, value in enumerate(hashes.tolist()):
                spelled = _spelled(words, words.bounds[i] + k, size)
                found.setdefault(size, {}).setdefault(value, []).append((spelled, i))
        self.by_length = found
        self.sorted = {n: np.sort(np.fromiter(d, np.uint64, len(d))) for n, d in found.items()}

    def hits(self, words: Words) -> list[tuple[int, int, int]]:
        """(first word, length, item) of every occurrence, verified; words
        count from the start of ``words``."""
        found = []
        for size, known in self.sorted.items():
            hashes = windows(words.hashes, size)
            at = np.searchsorted(known, hashes)
            at[at == len(known)] = 0
            for k in np.flatnonzero(known[at] == hashes).tolist():
                text = np.searchsorted(words.bounds, k, side="right")
                if k + size > words.bounds[text]:
                    continue  # the window spans two documents
                spelled = _spelled(words, k, size)
                found += [
                    (k, size, item)
                    for own, item in self.by_length[size][int(hashes[k])]
                    if own == spelled
                ]
        return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((begin, end))
    return out


def _without(words: Words, i: int, spans: list[tuple[int, int]]) -> str:
    """Text ``i`` without the words in ``spans``; what lies between the words
    of a span goes with them."""
    kept, at, first = [], words.offsets[i], words.bounds[i]
    for begin, end in spans:
        kept.append(words.data[at : words.starts[first + begin]].tobytes())
        at = words.ends[first + end - 1]
    return b"".join([*kept, words.data[at : words.offsets[i + 1]].tobytes()]).decode()


def _scanner(index):
    """A column function of whole texts: their words, hit ranges and items,
    and what is left of a text with hits."""

    def scan(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            words = hash_words(part.column("text"), ALPHANUMERIC)
            n = part.num_rows
            spans, items = [[] for _ in range(n)], [set() for _ in range(n)]
            for k, size, item in index.value.hits(words):
                i = int(np.searchsorted(words.bounds, k, side="right")) - 1
                begin = k - int(words.bounds[i])
                spans[i].append((begin, begin + size))
                if index.value.item_ids[item] is not None:
                    items[i].add(index.value.item_ids[item])
            for i, count in enumerate(np.diff(words.bounds).tolist()):
                merged = _merged(spans[i])
                parts.append(
                    {
                        "n_words": count,
                        "spans": [{"start": a, "end": b} for a, b in merged],
                        "items": sorted(items[i]),
                        "rest": _without(words, i, merged) if merged else None,
                    }
                )
        return pa.array(parts, _HITS_TYPE)

    return F.arrow_udf(scan, HITS)


_HITS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
        ("rest", pa.string()),
    ]
)


def _all_windows(id_column: str, lengths: list[int] | None) -> callable:
    """Every window of every text as a row; without ``lengths``, those of a
    benchmark item."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=1 << 18):
                words = hash_words(part.column("text"), ALPHANUMERIC)
                for i, key in enumerate(part.column(id_column).to_pylist()):
                    own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                    for size in lengths or [min(WINDOW_WORDS, len(own))]:
                        if not size or size > len(own):
                            continue
                        first = int(words.bounds[i])
                        hashes = windows(own, size)
                        yield pa.RecordBatch.from_pandas(
                            pd.DataFrame(
                                {
                                    "key": key,
                                    "start": np.arange(len(hashes), dtype=np.int32),
                                    "size": np.int32(size),
                                    "hash": hashes.view(np.int64),
                                    "spelled": [
                                        _spelled(words, first + k, size) for k in range(len(hashes))
                                    ],
                                }
                            ),
                            preserve_index=False,
                        )

    return spread


def _joined_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences by a join of windows, for a benchmark of any size."""
    row = "start int, size int, hash long, spelled binary"
    # An id gets a mark before it, so that the empty text stands for no id.
    items = items.withColumn("item_id", F.coalesce(F.concat(F.lit("="), "item_id"), F.lit("")))
    known = items.mapInArrow(_all_windows("item_id", None), f"key string, {row}")
    lengths = [r[0] for r in known.select("size").distinct().collect()]  # at most WINDOW_WORDS
    item = F.when(F.col("key") != "", F.substr("key", F.lit(2)))
    known = known.select(item.alias("item"), "size", "hash", "spelled").distinct()
    found = docs.mapInArrow(_all_windows("doc_id", lengths), f"key long, {row}")
    return found.join(known, ["size", "hash", "spelled"]).select(
        F.col("key").alias("doc_id"), "start", (F.col("start") + F.col("size")).alias("end"), "item"
    )


def _rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """What ``_without`` leaves of each text that has spans."""
    out = []
    for text, own in zip(texts, spans, strict=True):
        if own is None or not len(own):
            out.append(None)
            continue
        words = hash_words(pa.array([text], pa.large_string()), ALPHANUMERIC)
        out.append(_without(words, 0, [(s["start"], s["end"]) for s in own]))
    return pd.Series(out, dtype=object)


def _merge_spans(spans: pd.Series) -> pd.Series:
    return spans.map(
        lambda s: [{"start": a, "end": b} for a, b in _merged([(x["start"], x["end"]) for x in s])]
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """``docs`` plus the column ``name``, a struct of ``n_words``, ``spans``
    (the word ranges that benchmark windows cover, merged), ``items`` (the ids
    of the items they come from, sorted as strings) and ``rest`` (the text
    without those ranges; null if there are none).

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. An item with fewer than ten words is
    one window. Null, empty and wordless texts have no words and no hits;
    repeated items count once, the passages of items with a null id are found
    like any other but not named in ``items``. An empty benchmark leaves every document clean.
    """
    small_batches(docs.sparkSession)
    items = (
        benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
        .where("text is not null")
        .distinct()
    )
    # A window starts at each word, so the words bound the windows.
    bound = items.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0]
    if (bound or 0) <= max_broadcast_windows:
        rows = items.collect()
        index = BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows], WINDOW_WORDS)
        scan = _scanner(docs.sparkSession.sparkContext.broadcast(index))
        return docs.withColumn(name, scan(F.col("text").cast("string")))
    merge = F.pandas_udf(_merge_spans, SPANS)
    columns, row = docs.columns, free_name(docs, "row")
    docs = with_row_key(docs, row)
    texts = docs.select(docs[row].alias("doc_id"), F.col("text").cast("string"))
    hits = _joined_hits(texts, items).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("s"),
        F.sort_array(F.collect_set("item")).alias("i"),
    )
    hits = hits.select(F.col("doc_id").alias("_hit_id"), F.struct(merge("s").alias("s"), "i").alias("_hit"))
    found = F.struct(
        F.regexp_count(F.coalesce(docs["text"].cast("string"), F.lit("")), F.lit(WORD))
        .cast("long")
        .alias("n_words"),
        F.coalesce("_hit.s", F.array().cast(SPANS)).alias("spans"),
        F.coalesce("_hit.i", F.array().cast("array<string>")).alias("items"),
        F.pandas_udf(_rest, "string")(docs["text"].cast("string"), F.col("_hit.s")).alias("rest"),
    )
    return docs.join(hits, docs[row] == hits["_hit_id"], "left").select(
        *[docs[c] for c in columns], found.alias(name)
    )


def _words_hit(hits: str) -> F.Column:
    return F.aggregate(
        F.col(hits)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many of its words lie in benchmark windows,
    from how many items, and a digest of the item ids."""
    found = with_contamination(docs.select("doc_id", "text"), benchmark, "hits")
    return found.select(
        "doc_id",
        "hits.n_words",
        _words_hit("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
        F.col("hits.items").alias("items"),
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, max_hit_percent: int = 50
) -> DataFrame:
    """``docs`` without benchmark passages: the covered words are cut out of
    a text, and a document of which they make up more than
    ``max_hit_percent`` goes as a whole. Clean documents stay as they are."""
    hits = free_name(docs, "hits")
    found = with_contamination(docs, benchmark, hits)
    return (
        found.where(100 * _words_hit(hits) <= max_hit_percent * F.col(hits)["n_words"])
        .withColumn("text", F.coalesce(F.col(hits)["rest"], F.col("text").cast("string")))
        .select(*docs.columns)
    )
