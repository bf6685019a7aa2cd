"""Word sequences that occur together more often than their parts do apart.

A suffix tree of the corpus, cut off at four words, has the count of every
phrase: it is the number of suffixes below the phrase's node. The tree is never
held whole. As in vertical partitioning for very large suffix trees:

1. the frequencies of the possible prefixes (word pairs) are counted first;
2. the suffixes below frequent prefixes are grouped by prefix, so that a group
   fits a fixed memory budget; a prefix too frequent for one group is
   lengthened by a word, which parts it;
3. each group is sorted into its own subtree, independently of the others, and
   the counts of all its phrases are sums over runs of its leaves.

Words travel as 64-bit hashes of word and language; their texts come back in
by a join at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.llm.frames import small_batches
from bomlens.llm.words import Words, _byte_codes, hash_words, mix, text_slices
from bomlens.staging import materialize

MAX_WORDS = 4
MIN_COUNT = 30
#: A longer phrase with this share (in percent) of a phrase's count replaces it.
ABSORBING_PERCENT = 80
TOP_PHRASES = 2000
#: Suffixes that one task holds as a subtree.
GROUP_SUFFIXES = 1_000_000
#: Bits of the map of frequent pairs that every task gets, whatever the corpus.
#: Pairs that share a bit with a frequent one are counted for nothing.
MAP_BITS = 1 << 26

_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORDS = _byte_codes({0x20, 0x09, *np.flatnonzero(_PIECE_ENDS).tolist()})
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

COUNTS = "w1 long, w2 long, w3 long, w4 long, n long"


def _language_seeds(langs: pa.Array) -> np.ndarray:
    """A number per row that stands for its language."""
    coded = langs.dictionary_encode()
    digests = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in coded.dictionary.to_pylist()]
    return np.frombuffer(b"".join(digests), np.uint64)[coded.indices.to_numpy()]


def _read(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with their words, the words' hashes by language, and
    for how many words the piece goes on from each, itself included (at most
    MAX_WORDS)."""
    for part in text_slices(batch):
        words = hash_words(part.column("text"), _WORDS)
        n = len(words.starts)
        if not n:
            continue
        seeds = np.repeat(_language_seeds(part.column("lang")), np.diff(words.bounds))
        cuts = np.concatenate(([0], np.cumsum(_PIECE_ENDS[words.data])))
        ends_here = np.ones(n, bool)
        ends_here[:-1] = cuts[words.ends[:-1]] != cuts[words.starts[1:]]
        ends_here[words.bounds[1:][words.bounds[1:] > 0] - 1] = True
        last = np.flatnonzero(ends_here)
        left = last[np.searchsorted(last, np.arange(n))] - np.arange(n) + 1
        yield part, words, mix(words.hashes ^ seeds), np.minimum(left, MAX_WORDS)


def _pair_keys(hashes: np.ndarray) -> np.ndarray:
    """A key of each word with the next one."""
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, words, hashes, _ in _read(batch):
            _, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            # Words and the gaps between them, as one array over the same bytes.
            edges = np.column_stack([words.starts, words.ends]).ravel().astype(np.int64)
            lowered = pa.py_buffer(_LOWER[words.data])
            texts = pa.Array.from_buffers(
                pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), lowered]
            )
            owner = np.searchsorted(words.bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("lang").take(pa.array(owner)),
                    pa.array(hashes[at].view(np.int64)),
                    texts.take(pa.array(2 * at)).cast(pa.binary()),
                    pa.array(counts),
                ],
                ["lang", "w", "word", "n"],
            )


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, hashes, left in _read(batch):
            keys, counts = np.unique(_pair_keys(hashes)[left[:-1] > 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["pair", "n"])


def _suffixes(
    batches: Iterable[pa.RecordBatch], frequent: np.ndarray, long_prefixes: np.ndarray, n_groups: int
) -> Iterator[pa.RecordBatch]:
    """Suffixes that begin with a frequent pair, up to the first word that
    follows in no frequent pair, with their group."""
    for batch in batches:
        for _, _, hashes, left in _read(batch):
            keys = _pair_keys(hashes)
            slots = (keys & np.uint64(MAP_BITS - 1)).astype(np.int64)
            goes_on = np.append((frequent[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 > 0, False)
            goes_on &= left > 1
            at = np.flatnonzero(goes_on)
            padded = np.append(hashes, np.zeros(MAX_WORDS, np.uint64))
            goes_on = np.append(goes_on, np.zeros(MAX_WORDS, bool))
            rows = np.zeros((len(at), MAX_WORDS), np.uint64)
            inside = np.ones(len(at), bool)
            for k in range(MAX_WORDS):
                rows[:, k] = np.where(inside, padded[at + k], 0)
                inside = inside & goes_on[at + k]
            prefix = keys[at]
            longer = np.isin(prefix, long_prefixes)
            prefix = np.where(longer, mix(prefix + rows[:, 2]), prefix)
            order = np.lexsort(rows.T[::-1])
            rows, prefix, longer = rows[order], prefix[order], longer[order]
            first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)])
            counts = np.diff(np.append(first, len(rows)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((prefix[first] % np.uint64(n_groups)).astype(np.int64)),
                    pa.array(longer[first]),
                    *[pa.array(rows[first, k].view(np.int64)) for k in range(MAX_WORDS)],
                    pa.array(counts),
                ],
                ["grp", "longer", "w1", "w2", "w3", "w4", "n"],
            )


def _subtree(leaves: pa.Table, min_count: int) -> pa.Table:
    """The phrases of one group and their counts. Only the pairs of lengthened
    prefixes may go on in other groups; they are given whatever their count."""
    rows = np.column_stack([leaves.column(f"w{k + 1}").to_numpy() for k in range(MAX_WORDS)])
    longer, n = leaves.column("longer").to_numpy(), leaves.column("n").to_numpy()
    order = np.lexsort(rows.T[::-1])
    rows, longer, n = rows[order], longer[order], n[order]
    found, counts = [], []
    for depth in range(2, MAX_WORDS + 1):
        new = np.append(True, (rows[1:, :depth] != rows[:-1, :depth]).any(axis=1))
        first = np.flatnonzero(new)
        totals = np.add.reduceat(n, first)
        keep = (rows[first, depth - 1] != 0) & ((totals >= min_count) | (longer[first] & (depth == 2)))
        nodes = rows[first[keep]].copy()
        nodes[:, depth:] = 0
        found.append(nodes)
        counts.append(totals[keep])
    nodes = np.concatenate(found)
    columns = {f"w{k + 1}": nodes[:, k] for k in range(MAX_WORDS)}
    return pa.table({**columns, "n": np.concatenate(counts)})


def _frequent_map(pairs: DataFrame) -> np.ndarray:
    """The bit map of frequent pairs; at most MAP_BITS / 64 rows are gathered."""
    slot = F.col("pair").bitwiseAND(F.lit(MAP_BITS - 1))
    rows = (
        pairs.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
        .toArrow()
    )
    found = np.zeros(MAP_BITS // 64, np.int64)
    found[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return found.view(np.uint8)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(words, phrases): the count of every word, and that of every phrase of
    two to four words with at least ``min_count`` occurrences.

    ``words`` has (lang, w, word, n), ``phrases`` (words array<long>, n), with
    the words' ``w``.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string")
    )
    words = materialize(
        texts.mapInArrow(_word_counts, "lang string, w long, word binary, n long")
        .groupBy("lang", "w", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("word", F.col("word").cast("string"))
    )
    pairs = materialize(
        texts.mapInArrow(_pair_counts, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_groups = 1 + 2 * total // GROUP_SUFFIXES
    # There are at most total / (GROUP_SUFFIXES / 4) such prefixes.
    too_long = pairs.where(F.col("n") > GROUP_SUFFIXES // 4).select("pair").toArrow()
    long_prefixes = too_long.column("pair").to_numpy().view(np.uint64)
    frequent = _frequent_map(pairs)
    leaves = texts.mapInArrow(
        lambda batches: _suffixes(batches, frequent, long_prefixes, n_groups),
        f"grp long, longer boolean, {COUNTS}",
    )
    nodes = leaves.groupBy("grp").applyInArrow(lambda group: _subtree(group, min_count), COUNTS)
    hashes = [f"w{k + 1}" for k in range(MAX_WORDS)]
    phrases = nodes.groupBy(*hashes).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return words, materialize(phrases.select(F.filter(F.array(*hashes), lambda w: w != 0).alias("words"), "n"))


def _parts(words: Column) -> Column:
    """The contiguous parts of two or more words that are shorter than all."""
    size = F.size(words)
    at = lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda i: F.slice(words, i, length))
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), at))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    breaks; phrases are two to four consecutive words of a piece that occur
    ``min_count`` times or more. ``a`` counts the phrase, ``l`` and ``r`` the two
    parts at its weakest cut, ``n`` all words of the language; ``score`` is
    2,000,000 * a / (l + r), rounded down: a million if the parts never occur
    apart. A phrase is left out if a longer one around it has 80 % of its
    occurrences. Equal scores rank by ``a``, then by the phrase's bytes.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A null text
    has no words, and documents without a language count as ``und``. Repeated
    rows count as often as they occur. An empty table gives an empty result.
    """
    words, phrases = phrase_counts(docs, min_count)
    size = F.size("words")
    counts = phrases.unionByName(words.where(F.col("n") >= min_count).select(F.array("w").alias("words"), "n"))
    within = (
        phrases.where(size > 2)
        .select("n", F.explode(_parts(F.col("words"))).alias("words"))
        .groupBy("words")
        .agg(F.max("n").alias("longest_n"))
    )
    kept = phrases.withColumnRenamed("n", "a").join(within, "words", "left").where(
        F.col("longest_n").isNull() | (100 * F.col("longest_n") < ABSORBING_PERCENT * F.col("a"))
    )
    cut = kept.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words",
        "a",
        "k",
        F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"),
    )
    cut = cut.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cut = cut.join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    # The product is a decimal, since it may pass 64 bits.
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div (l + r)")
    weakest = materialize(
        cut.groupBy("words", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("words", "a", "cut.score", "cut.l", "cut.r")
    )
    spelt = (
        weakest.select("words", F.posexplode("words").alias("at", "w"))
        .join(words.where(F.col("n") >= min_count).select("lang", "w", "word"), "w")
        .groupBy("words", "lang")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
        .select("words", "lang", F.array_join(F.col("spelt.word"), " ").alias("phrase"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        weakest.join(spelt, "words").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
