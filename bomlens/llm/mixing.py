"""Mixing sources to target weights, spread evenly over output shards.

Every source's documents fall into blocks. How many blocks a source gives is
its quota; a source may give each block up to twice. The quotas then go down a
splitting tree: each node deals its blocks at random to two halves of equal
size, so what each source gives a half is a multivariate hypergeometric draw
from exact quotas, and no shard's mix drifts. At the leaves the quota places
of a source take its blocks in permuted order, each place another one, and a
shard is shuffled within itself.

Only block totals are ordered and dealt, of which there are a few thousand
whatever the corpus size; documents are joined to their block. All of it is
DataFrame work, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.llm.frames import free_name, with_row_key
from bomlens.staging import materialize

WEIGHTS = (3, 1, 2)
TOTAL_PERCENT = 150
MAX_REPEATS = 2
#: Blocks over all sources, about; a source gets them by its size, one at least.
N_BLOCKS = 4096
#: 2 ** TREE_LEVELS output shards.
TREE_LEVELS = 4
#: Words of a shard that one task writes, about.
SLICE_WORDS = 10_000_000
SEED = 17

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from the (source, size) of documents.

    Sources in code point order, null last, weigh ``WEIGHTS`` in turn and
    share ``TOTAL_PERCENT`` of all sizes. No target exceeds ``MAX_REPEATS``
    times the source's size; what is cut off goes to the other sources by
    weight, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS)))
    sources = materialize(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), turn + 1))
    )
    most = MAX_REPEATS * F.col("source_size")
    per_weight = 0.0
    while True:
        full = per_weight * F.col("weight") > most
        total, capped, weights = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        after = (total * TOTAL_PERCENT / 100 - (capped or 0)) / weights if weights else per_weight
        if after <= per_weight:
            break
        per_weight = after
    target = F.least(F.lit(per_weight) * F.col("weight"), most.cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def _dealt(quotas: DataFrame) -> DataFrame:
    """``quotas`` (one row per block a source gives) plus its ``shard``."""
    node = quotas.withColumn("shard", F.lit(0))
    for level in range(TREE_LEVELS):
        draw = F.xxhash64(F.lit(SEED), F.lit(level), "source_no", "place")
        within = Window.partitionBy("shard")
        half = F.row_number().over(within.orderBy(draw, "source_no", "place")) * 2 > (
            F.count("*").over(within) + 1
        )
        node = node.withColumn("shard", 2 * F.col("shard") + half.cast("int"))
    return node


def _size() -> Column:
    """The number of words of ``text``."""
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(_WORD))
    return size.cast("long").alias("size")


def _in_blocks(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, size and any others) with their source's figures and their block."""
    named = sources.withColumnRenamed("source", "own")
    return (
        docs.join(named, F.col("source").eqNullSafe(F.col("own")))
        .drop("own", "source")
        .withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.col("n_blocks")))
    )


def _deal(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The figures of every source and the shards of every block, from the
    (doc_id, source, size) of documents."""
    targets = source_targets(sizes)
    total = F.greatest(F.lit(1), F.sum("source_size").over(Window.partitionBy()))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialize(
        targets.withColumn("source_no", F.xxhash64(F.lit(SEED), "source", F.col("source").isNull()))
        .withColumn("n_blocks", F.ceil(F.greatest(F.lit(1), N_BLOCKS * F.col("source_size") / total)))
        .withColumn("whole", whole.cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    # The rest of a target takes blocks in permuted order; the block in which
    # it ends gives only the documents that fit, in an order of its own.
    permuted = Window.partitionBy("source_no").orderBy(
        F.xxhash64(F.lit(SEED), "source_no", "block"), "block"
    )
    blocks = materialize(
        _in_blocks(sizes, sources)
        .groupBy("source_no", "whole", "rest", "block")
        .agg(F.sum("size").alias("block_size"))
        .withColumn("before", F.sum("block_size").over(permuted) - F.col("block_size"))
        .withColumn("left", F.col("rest") - F.col("before"))
        .withColumn("rank", F.row_number().over(permuted))
        .withColumn("n", F.count("*").over(Window.partitionBy("source_no")))
        .withColumn("copies", F.col("whole") + (F.col("left") > 0).cast("int"))
    )
    quotas = blocks.where("copies > 0").select(
        "source_no",
        "block",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
        "rank",
        "n",
    )
    quotas = quotas.withColumn("place", (F.col("copy") - 1) * F.col("n") + F.col("rank"))
    shards = (
        _dealt(quotas)
        .groupBy("source_no", "block")
        .agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("dealt"))
    )
    given = blocks.join(shards, ["source_no", "block"], "left").select(
        "source_no", "block", "block_size", "left", "dealt"
    )
    return sources, materialize(given)


def _with_shards(docs: DataFrame, sources: DataFrame, given: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, size and any others) plus ``shards``, one entry
    per copy that the mix takes. Only documents of the blocks in which a target
    ends are shuffled; the others find their block in a small table."""
    found = _in_blocks(docs, sources).join(given, ["source_no", "block"])
    partly = (F.col("left") > 0) & (F.col("left") < F.col("block_size"))
    within = Window.partitionBy("source_no", "block").orderBy(
        F.xxhash64(F.lit(SEED + 1), "doc_id"), "doc_id"
    )
    columns = [c for c in docs.columns if c != "source"] + ["source_size", "target", "whole", "dealt"]
    fits = F.sum("size").over(within) - F.col("size") / 2 <= F.col("left")
    split = found.where(partly).withColumn("extra", fits).select(*columns, "extra")
    others = found.where(~partly | partly.isNull()).select(*columns, (F.col("left") > 0).alias("extra"))
    own = F.filter(
        F.coalesce("dealt", F.array().cast("array<struct<copy:int,shard:int>>")),
        lambda d: (d["copy"] <= F.col("whole")) | F.col("extra"),
    )
    return others.unionAll(split).withColumn("shards", F.transform(own, lambda d: d["shard"]))


def _taken() -> Column:
    return (F.col("size") * F.size("shards")).cast("long").alias("taken")


def _sizes(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"), _size()))


def mixing_plan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, size (its words), source_size, target,
    taken (words the mix takes of it, repeats counted) and shards (one entry
    per copy the mix takes).

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``source``; null is a
    source like any other. Null and empty texts have size 0. Reruns on the
    same rows give the same plan, however they are partitioned.
    """
    sizes = _sizes(docs)
    return _with_shards(sizes, *_deal(sizes)).select(
        "doc_id", "size", "source_size", "target", _taken(), "shards"
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with a row for every copy taken, plus the
    columns shard and place, by which a shard's rows are shuffled. A document
    without words adds nothing to any target and comes with its block. Rows
    with a null or repeated ``doc_id`` are documents like any other.

    A task writes about ``SLICE_WORDS`` words: large shards are dealt in slices.
    Texts are shuffled once, to the shards.
    """
    columns, row = docs.columns, free_name(docs, "row")
    shard, place = free_name(docs, "shard"), free_name(docs, "place")
    docs = with_row_key(docs, row)
    sizes = _sizes(docs.select(docs[row].alias("doc_id"), "text", "source"))
    sources, given = _deal(sizes)
    words = _with_shards(sizes, sources, given).agg(F.sum(_taken())).first()[0] or 0
    slices = 1 + words // (SLICE_WORDS * 2**TREE_LEVELS)
    whole = docs.select(
        docs[row].alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        _size(),
        F.struct(*[docs[c] for c in columns]).alias("doc"),
    )
    copies = _with_shards(whole, sources, given).select("doc", "doc_id", F.posexplode("shards").alias("copy", "to"))
    copies = copies.select(
        *[F.col("doc")[c].alias(c) for c in columns],
        F.xxhash64(F.lit(SEED + 2), "doc_id", "copy").alias(place),
        F.col("to").alias(shard),
    )
    own_slice = F.pmod(F.xxhash64(F.lit(SEED + 3), place), F.lit(slices))
    task = (F.col(shard) * slices + own_slice).cast("int")
    return copies.repartitionById(slices * 2**TREE_LEVELS, task).sortWithinPartitions(shard, place)
