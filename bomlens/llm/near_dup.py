"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of five-word shingles, and two are linked when their
Jaccard similarity reaches a threshold. Comparing all pairs is out of
reach, so the join follows chosen paths:

1. every set gets a signature of minwise hashes; equal sets are folded into
   one representative first, whatever the number of copies;
2. several independent trees branch the representatives by selected minwise
   values. A node small enough is compared exhaustively on the signatures; a
   larger one branches again by further values, in expectation ``1 /
   threshold`` of them, so that a linked pair survives each level;
3. what the leaves relate forms candidate groups, and every link inside a
   group is confirmed or refused on the full shingle sets.

Two documents at the threshold miss each other in one single-level tree with
probability 0.15 for a threshold of 0.85, and in all sixteen with about 1e-13;
a path of three levels still misses fewer than one pair in a thousand, and
pairs that share a group through others are compared anyway.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.llm.components import connected_components, least_label
from bomlens.llm.frames import near_ids, small_batches
from bomlens.llm.words import SPACED, hash_words, mix, shingles, text_slices
from bomlens.staging import materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
N_HASHES = 64
N_TREES = 16
MAX_LEVELS = 6
#: A node of at most this many documents is compared exhaustively.
LEAF_SIZE = 32
#: A branch that keeps this share of a node's documents shows that they are
#: near copies of each other, which further branching would not part.
DENSE_SHARE = 0.7
#: Shingles compared in one task, about; a short text counts as LEAST_LOAD.
TASK_SHINGLES = 1 << 21
LEAST_LOAD = 128
#: Shingles that at most so many sets of a task hold are counted pair by pair.
FEW_HOLDERS = 16
ROWS_AT_A_TIME = 512
COLUMNS_AT_A_TIME = 1024

_SALTS = mix(np.arange(1, N_HASHES + 1, dtype=np.uint64))
_FACTORS = mix(np.arange(1001, 1001 + N_HASHES, dtype=np.uint64)) | np.uint64(1)


def minwise(values: np.ndarray) -> np.ndarray:
    """The smallest of the set's hashes under each of the hash functions."""
    least = np.full(N_HASHES, np.iinfo(np.uint64).max)
    for i in range(0, len(values), 4096):
        hashed = (values[i : i + 4096, None] ^ _SALTS) * _FACTORS
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def text_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The shingle set of every text of ``batch``."""
    for part in text_slices(batch):
        words = hash_words(part.column("text"), SPACED)
        for begin, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield shingles(words.hashes[begin:end], SHINGLE_WORDS)


def _fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures, sketches = [], [], [], []
        for values in text_sets(batch):
            digest = hashlib.blake2b(values.tobytes(), digest_size=16).digest()
            least = minwise(values)
            sizes.append(len(values))
            keys.append(digest)
            signatures.append((mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            sketches.append((mix(least) & np.uint64(255)).astype(np.uint8).tobytes())
        n = len(sizes)
        flat = np.concatenate(signatures) if n else np.empty(0, np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(
                    np.arange(0, (n + 1) * N_HASHES, N_HASHES, dtype=np.int32), pa.array(flat)
                ),
                pa.array(sketches, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_key", "signature", "sketch"],
        )


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature, sketch) of whole texts."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _fingerprint,
        "doc_id long, n_shingles long, set_key binary, signature array<int>, sketch binary",
    )


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            before = held + ([batch.slice(0, last)] if last else [])
            yield pa.Table.from_batches(before)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def candidate_agreement(threshold_percent: int) -> float:
    """Signature agreement that makes a candidate: five standard errors below
    the threshold, in whole percent."""
    t = threshold_percent / 100
    return math.floor(100 * (t - 5 * math.sqrt(t * (1 - t) / N_HASHES))) / 100


def _compare_leaves(batches: Iterable[pa.RecordBatch], agreement: float) -> Iterator[pa.RecordBatch]:
    """Links from each document to the first of its node that its signature
    relates it to; all pairs within a node are compared."""
    for table in _runs(batches, "node"):
        node = table.column("node").to_numpy()
        ids = table.column("doc_id").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8)
        sketch = sketch.reshape(len(ids), N_HASHES)
        found = [(np.empty(0, np.int64),) * 2]
        for step in range(1, LEAF_SIZE):
            left = np.flatnonzero(node[step:] == node[:-step])
            if not len(left):
                break
            for part in np.array_split(left, len(left) // 100_000 + 1):
                same = (sketch[part] == sketch[part + step]).sum(axis=1)
                part = part[same >= agreement * N_HASHES]
                found.append((part, part + step))
        a, b = (np.concatenate(side) for side in zip(*found, strict=True))
        labels = least_label(a, b, len(ids))
        moved = np.flatnonzero(labels != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["a", "b"]
        )


def _value_at(position) -> F.Column:
    return F.element_at("signature", (position + 1).cast("int"))


def _branch(k: int) -> F.Column:
    """The child of ``node`` that the ``k``-th value selected there leads to."""
    chosen = F.pmod(F.xxhash64("node", F.lit(k)), F.lit(N_HASHES))
    return F.xxhash64("node", chosen, _value_at(chosen))


def candidate_links(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Links (a, b) between documents that some tree leaf relates.

    ``sets`` holds one row per distinct set (doc_id, signature, sketch).
    """
    step = N_HASHES // N_TREES
    agreement = candidate_agreement(threshold_percent)
    roots = F.array(*[F.xxhash64(F.lit(t), _value_at(F.lit(t * step))) for t in range(N_TREES)])
    at = sets.select("doc_id", "signature", F.explode(roots).alias("node"))
    at = at.select("doc_id", "node", _branch(0).alias("next"))
    links, alike = None, []
    for level in range(1, MAX_LEVELS + 1):
        sizes = (
            at.groupBy("node", "next")
            .agg(F.count("*").alias("n"))
            .groupBy("node")
            .agg(F.sum("n").alias("n"), F.max(F.struct("n", "next")).alias("top"))
            .where("n > 1")
        )
        dense = F.when(F.col("top.n") >= DENSE_SHARE * F.col("n"), F.col("top.next"))
        at = materialize(at.join(sizes.select("node", "n", dense.alias("dense")), "node"))
        small = at.where(F.col("n") <= LEAF_SIZE).join(sets.select("doc_id", "sketch"), "doc_id")
        found = (
            small.select("node", "doc_id", "sketch")
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(lambda batches: _compare_leaves(batches, agreement), "a long, b long")
        )
        links = found if links is None else links.unionAll(found)
        at = at.where(F.col("n") > LEAF_SIZE)
        if level == MAX_LEVELS:
            alike.append(at.select("node", "doc_id"))
            break
        in_dense = F.col("next").eqNullSafe(F.col("dense"))
        alike.append(at.where(in_dense).select(F.col("next").alias("node"), "doc_id"))
        at = at.where(~in_dense)
        if at.isEmpty():
            break
        # A node branches by one selected value, and by a second one in as
        # many cases as make 1 / threshold values in expectation.
        second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(10_000)) < (
            10_000 * (100 - threshold_percent) // threshold_percent
        )
        branches = F.when(second, F.array_distinct(F.array("next", _branch(1)))).otherwise(F.array("next"))
        at = at.join(sets.select("doc_id", "signature"), "doc_id").select(
            "doc_id", "signature", F.explode(branches).alias("node")
        )
        at = at.select("doc_id", "node", _branch(0).alias("next"))
    # Members of a dense branch, or of a node that a whole path of values left
    # large, are candidates of each other without a comparison.
    at = reduce(DataFrame.unionAll, alike)
    first = at.groupBy("node").agg(F.min("doc_id").alias("b"))
    dense = at.join(first, "node").select(F.col("doc_id").alias("a"), "b").where("a != b")
    return links.unionAll(dense)


def _shared(owner: np.ndarray, column: np.ndarray, rows: range, n: int) -> np.ndarray:
    """How many columns each of ``rows`` has in common with each of ``n`` sets."""
    common = np.zeros((len(rows), n), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_A_TIME):
        lo, hi = np.searchsorted(column, (begin, begin + COLUMNS_AT_A_TIME))
        held = np.zeros((n, min(COLUMNS_AT_A_TIME, int(column[hi - 1]) + 1 - begin)), np.float32)
        held[owner[lo:hi], column[lo:hi] - begin] = 1
        common += held[rows.start : rows.stop] @ held.T
    return common


def linked(sets: list[np.ndarray], threshold_percent: int) -> np.ndarray:
    """For each set the first one that it reaches over links.

    All pairs are compared by exact intersections. Shingles of few sets are
    counted pair by pair and the others by matrix products, some rows at a time,
    so memory grows with the sets and not with their pairs.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.concatenate(([0], np.cumsum(values[1:] != values[:-1])))
    holders = np.bincount(column)[column]
    few, many = (holders > 1) & (holders <= FEW_HOLDERS), holders > FEW_HOLDERS
    rare_column, rare_owner = column[few], owner[few]
    met = [np.empty(0, np.int64)]
    for step in range(1, FEW_HOLDERS):
        at = np.flatnonzero(rare_column[step:] == rare_column[:-step])
        if not len(at):
            break
        met.append(rare_owner[at] * n + rare_owner[at + step])
    pairs, n_rare = np.unique(np.concatenate(met), return_counts=True)
    owner, column = owner[many], np.unique(column[many], return_inverse=True)[1]
    labels = np.arange(n)
    for begin in range(0, n, ROWS_AT_A_TIME):
        rows = range(begin, min(n, begin + ROWS_AT_A_TIME))
        common = _shared(owner, column, rows, n)
        lo, hi = np.searchsorted(pairs, (begin * n, rows.stop * n))
        common.ravel()[pairs[lo:hi] - begin * n] += n_rare[lo:hi]
        for i in range(0, len(rows), 64):
            own = slice(begin + i, min(rows.stop, begin + i + 64))
            shared = common[i : i + 64].astype(np.int64)
            union = sizes[own, None] + sizes - shared
            # Sets that have met already need no further link.
            new = (100 * shared >= threshold_percent * union) & (labels[own, None] != labels)
            a, b = np.nonzero(new)
            if len(a):
                a, b = np.append(a + own.start, np.arange(n)), np.append(b, labels)
                labels = least_label(a, b, n)
    return labels


def _confirm(batches: Iterable[pa.RecordBatch], threshold_percent: int) -> Iterator[pa.RecordBatch]:
    """(a, b) from each document to the smallest one it reaches in its task."""
    for table in _runs(batches, "task"):
        tasks = table.column("task").to_numpy()
        ids = table.column("doc_id").to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], tasks[1:] != tasks[:-1], [True])))
        found_a, found_b = [], []
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            own = ids[begin:end]
            order = np.argsort(own)
            sets = [s for b in table.slice(begin, end - begin).to_batches() for s in text_sets(b)]
            labels = linked([sets[i] for i in order], threshold_percent)
            found_a.append(own[order])
            found_b.append(own[order][labels])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found_a)), pa.array(np.concatenate(found_b))], ["a", "b"]
        )


def _tasks(members: DataFrame) -> DataFrame:
    """(doc_id, task) so that any two members of a group share a task.

    ``members`` has (doc_id, group, n_shingles). A group that is too large for
    one task is dealt into blocks, and each two blocks make a task.
    """
    load = F.sum(F.greatest("n_shingles", F.lit(LEAST_LOAD)))
    blocks = F.when(F.col("load") <= TASK_SHINGLES, 1).otherwise(F.ceil(2 * F.col("load") / TASK_SHINGLES))
    loads = members.groupBy("group").agg(load.alias("load")).select("group", blocks.alias("blocks"))
    dealt = materialize(
        members.join(loads, "group").withColumn(
            "block", F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks"))
        )
    )
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("block"))
    in_blocks = dealt.where("blocks > 1").select("doc_id", "group", "block", F.explode(others).alias("other"))
    return dealt.where("blocks = 1").select("doc_id", F.col("group").alias("task")).unionAll(
        in_blocks.select(
            "doc_id", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("task")
        )
    )


def confirmed_links(docs: DataFrame, members: DataFrame, threshold_percent: int) -> DataFrame:
    """Links (a, b) that join, in each group of ``members``, the documents whose
    full sets are linked, directly or through others."""
    tasks = _tasks(members)
    return (
        near_ids(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), tasks)
        .join(tasks, "doc_id")
        .select("task", "doc_id", "text")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(lambda batches: _confirm(batches, threshold_percent), "a long, b long")
    )


def near_duplicates(docs: DataFrame, threshold_percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, kept).

    Documents are linked from a similarity of ``threshold_percent`` on.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored. ``n_shingles`` is the size of the document's shingle set, a
    text shorter than a shingle counting as one; ``component_id`` is the
    smallest document id it reaches over links, itself included, and
    ``kept`` marks the one document of each component that has that id.
    Documents with a null, empty or blank text have an empty set and are
    linked with nothing, so all of them are kept. An empty table gives an
    empty result.
    """
    small_batches(docs.sparkSession)
    prints = materialize(fingerprints(docs))
    same = prints.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    same = materialize(
        prints.select("doc_id", "n_shingles", "set_key")
        .join(same, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    )
    firsts = same.where("doc_id = first_id and n_shingles > 0").select("doc_id")
    sets = materialize(prints.join(firsts, "doc_id").select("doc_id", "n_shingles", "signature", "sketch"))
    groups = connected_components(candidate_links(sets, threshold_percent))
    members = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).join(
        sets.select("doc_id", "n_shingles"), "doc_id"
    )
    parts = connected_components(confirmed_links(docs, members, threshold_percent))
    return (
        same.join(parts.withColumnRenamed("node", "first_id"), "first_id", "left")
        .withColumn("component_id", F.coalesce("component", "first_id"))
        .select(
            "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
        )
    )
