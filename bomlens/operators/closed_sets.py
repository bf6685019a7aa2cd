"""Closed itemsets of BOM-file baskets, and the rule basis they carry.

Listing every frequent itemset explodes as soon as a few long baskets agree:
two baskets of a hundred common items have 2^100 common subsets. A *closed*
itemset is one that no further item accompanies in every basket holding it.
The closed ones say the same with few rows: a set is frequent when a frequent
closed set contains it, and its count is the largest count among those.

The search grows closed sets only. A set is extended by one item and closed
(everything its baskets have in common is added); it is kept only if closing
added no item that sorts before the extending one, so each closed set is
reached on exactly one path and no list of known sets is needed.

Counting is the expensive part and is spread over the cluster. Baskets are cut
down to the frequent items, equal ones are folded into one row with a weight,
and the rows are dealt into blocks of bounded size. A round sends the sets of
one depth to every block; a task counts, for all its sets at once, the baskets
that hold the set together with each further item, as two matrix products.
Rounds are as many as the depth of the search, not as the number of sets, and
no task holds more than a block of baskets and a part of the sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.config import exact_fraction
from bomlens.operators import mining
from bomlens.operators.mining import PAIR_ITEM
from bomlens.operators.ordering import with_global_rank
from bomlens.staging import materialize

#: Distinct baskets and itemsets that one task compares at a time.
BLOCK_BASKETS = 8_192
PART_SETS = 4_096
#: Marks the count of a set itself among the counts of its extensions.
ITSELF = -1

_COUNTS = pa.schema([("codes", pa.list_(pa.int32())), ("code", pa.int32()), ("n", pa.int64())])


@dataclass(frozen=True)
class CodedBaskets:
    """Baskets over frequent items, whose codes follow the items' order.

    ``items`` has (code, the item's columns, basket_count) and ``baskets``
    (codes, weight, block). ``n_baskets`` counts all baskets, those without a
    frequent item included.
    """

    items: DataFrame
    baskets: DataFrame
    item_cols: tuple[str, ...]
    n_baskets: int
    n_items: int
    n_blocks: int
    min_count: int


def coded_baskets(
    lines: DataFrame, min_support: str, item_cols: Sequence[str] = PAIR_ITEM
) -> CodedBaskets:
    """The baskets of ``lines`` over the items that reach ``min_support``."""
    incidence = materialize(mining.item_incidence(lines, item_cols))
    n_baskets = mining.basket_total(incidence).first()["n_baskets"]
    min_count = mining.min_count_for(min_support, n_baskets)
    frequent = mining.item_basket_counts(incidence, item_cols).where(F.col("basket_count") >= min_count)
    ranked = with_global_rank(frequent, [F.col(c).asc() for c in item_cols], "code")
    items = materialize(ranked.withColumn("code", (F.col("code") - 1).cast("int")))
    folded = materialize(
        incidence.join(items.select(*item_cols, "code"), list(item_cols))
        .groupBy("source_file")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .groupBy("codes")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    n_blocks = max(1, -(-folded.count() // BLOCK_BASKETS))
    blocks = folded.withColumn("block", F.pmod(F.xxhash64("codes"), F.lit(n_blocks)).cast("int"))
    return CodedBaskets(items, blocks, tuple(item_cols), n_baskets, items.count(), n_blocks, min_count)


def _incidence_matrix(codes: pa.ChunkedArray, n_items: int) -> np.ndarray:
    """One row per list of ``codes``, 1 where the list has the column's code."""
    lists = codes.combine_chunks()
    matrix = np.zeros((len(lists), n_items))
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    matrix[rows, lists.flatten().to_numpy(zero_copy_only=False)] = 1
    return matrix


def _count_block(baskets: pa.Table, sets: pa.Table, n_items: int) -> pa.Table:
    """Baskets of one block holding each set, alone and with each item."""
    out = [_COUNTS.empty_table()]
    if baskets.num_rows and sets.num_rows:
        held = _incidence_matrix(baskets.column("codes"), n_items)
        weight = baskets.column("weight").to_numpy()
        for begin in range(0, sets.num_rows, 512):
            part = sets.slice(begin, 512)
            asked = _incidence_matrix(part.column("codes"), n_items)
            holding = (asked @ held.T == asked.sum(axis=1)[:, None]) * weight
            counts = np.column_stack([holding.sum(axis=1), holding @ held]).astype(np.int64)
            row, column = np.nonzero(counts)
            out.append(
                pa.table(
                    {
                        "codes": part.column("codes").combine_chunks().take(pa.array(row)),
                        "code": pa.array((column + ITSELF).astype(np.int32)),
                        "n": pa.array(counts[row, column]),
                    },
                    schema=_COUNTS,
                )
            )
    return pa.concat_tables(out)


def extension_counts(coded: CodedBaskets, sets: DataFrame) -> DataFrame:
    """How many baskets hold each set, and how many hold a further item too.

    ``sets`` has non-empty ``codes`` (sorted, no set twice). Returns (codes,
    basket_count, extended); ``extended`` lists (code, n) for every item found
    in a basket with the set, the set's own items included. A set that no
    basket holds has no row.
    """
    n_parts = max(1, -(-sets.count() // PART_SETS))
    dealt = (
        sets.select("codes")
        .withColumn("part", F.pmod(F.xxhash64("codes"), F.lit(n_parts)).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(coded.n_blocks - 1))))
    )
    baskets = coded.baskets.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    n_items = coded.n_items
    counted = (
        baskets.groupBy("block", "part")
        .cogroup(dealt.groupBy("block", "part"))
        .applyInArrow(
            lambda block, part: _count_block(block, part, n_items), "codes array<int>, code int, n long"
        )
    )
    pairs = counted.groupBy("codes", "code").agg(F.sum("n").alias("n"))
    itself = F.col("code") == ITSELF
    return pairs.groupBy("codes").agg(
        F.max(F.when(itself, F.col("n"))).alias("basket_count"),
        F.collect_list(F.when(~itself, F.struct("code", "n"))).alias("extended"),
    )


def _with(codes: Column, code: Column) -> Column:
    return F.sort_array(F.array_append(codes, code))


def closed_codes(coded: CodedBaskets) -> DataFrame:
    """(codes, basket_count) of every frequent closed itemset but the empty."""
    everywhere = F.collect_list(F.when(F.col("basket_count") == coded.n_baskets, F.col("code")))
    found = [
        coded.items.agg(F.sort_array(everywhere).alias("codes")).select(
            "codes", F.lit(coded.n_baskets).cast("long").alias("basket_count")
        )
    ]
    common = found[0].select(F.col("codes").alias("common"))
    sets = (
        coded.items.where(F.col("basket_count") < coded.n_baskets)
        .crossJoin(F.broadcast(common))
        .select(_with(F.col("common"), F.col("code")).alias("codes"), F.col("code").alias("last"))
    )
    while not (sets := materialize(sets)).isEmpty():
        closure = F.sort_array(
            F.transform(F.filter("extended", lambda x: x["n"] == F.col("basket_count")), lambda x: x["code"])
        )
        new_before = F.exists(
            "closure", lambda c: (c < F.col("last")) & ~F.array_contains("codes", c)
        )
        grown = materialize(
            extension_counts(coded, sets)
            .join(sets, "codes")
            .withColumn("closure", closure)
            .where(~new_before)
            .select("closure", "last", "basket_count", "extended")
        )
        found.append(grown.select(F.col("closure").alias("codes"), "basket_count"))
        further = F.filter(
            "extended",
            lambda x: (x["n"] >= coded.min_count)
            & (x["n"] < F.col("basket_count"))
            & (x["code"] > F.col("last")),
        )
        sets = grown.select("closure", F.explode(further["code"]).alias("last")).select(
            _with(F.col("closure"), F.col("last")).alias("codes"), "last"
        )
    return reduce(DataFrame.unionByName, found).where(F.size("codes") > 0)


def free_codes(coded: CodedBaskets) -> DataFrame:
    """(codes, basket_count) of the frequent itemsets that are in fewer
    baskets than each of their non-empty proper subsets: the shortest ways to
    name a group of baskets. Subsets of such a set are such sets too, so they
    are grown level by level."""
    level = coded.items.select(F.array("code").alias("codes"), "basket_count")
    found = [level]
    while True:
        further = F.filter(
            "extended",
            lambda x: (x["n"] >= coded.min_count)
            & (x["n"] < F.col("basket_count"))
            & (x["code"] > F.element_at("codes", -1)),
        )
        longer = materialize(
            extension_counts(coded, level)
            .select("codes", F.explode(further).alias("x"))
            .select(F.array_append("codes", F.col("x.code")).alias("codes"), F.col("x.n").alias("basket_count"))
        )
        subsets = longer.select(
            F.col("codes").alias("longer"),
            F.col("basket_count").alias("n"),
            F.explode(F.transform("codes", lambda c: F.array_remove("codes", c))).alias("codes"),
        )
        level = materialize(
            subsets.join(level, "codes")
            .where("basket_count > n")
            .groupBy(F.col("longer").alias("codes"), F.col("n").alias("basket_count"))
            .agg(F.count(F.lit(1)).alias("n_subsets"))
            .where(F.col("n_subsets") == F.size("codes"))
            .select("codes", "basket_count")
        )
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(level)


def _decoded(coded: CodedBaskets, sets: DataFrame) -> DataFrame:
    """(codes, items): the items behind each distinct list of codes."""
    return (
        sets.select("codes")
        .distinct()
        .withColumn("code", F.explode("codes"))
        .join(coded.items.select("code", F.struct(*coded.item_cols).alias("item")), "code")
        .groupBy("codes")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )


def closed_itemsets(
    lines: DataFrame, min_support: str = "0.07", item_cols: Sequence[str] = PAIR_ITEM
) -> DataFrame:
    """Every frequent closed itemset of the baskets of ``lines``: (items,
    size, basket_count, support). ``items`` is sorted. Repeated lines change
    nothing; without lines there are no rows."""
    coded = coded_baskets(lines, min_support, item_cols)
    closed = materialize(closed_codes(coded))
    return closed.join(_decoded(coded, closed), "codes").select(
        "items",
        F.size("items").alias("size"),
        "basket_count",
        (F.col("basket_count") / F.lit(coded.n_baskets)).alias("support"),
    )


def rule_basis(
    lines: DataFrame,
    min_support: str = "0.07",
    min_confidence: str = "0.5",
    item_cols: Sequence[str] = PAIR_ITEM,
) -> DataFrame:
    """The association rules of ``lines`` without those that follow from others.

    Each row goes from a shortest condition G to everything else in a closed
    itemset Z that contains G, when Z reaches ``min_support`` of the baskets and
    ``min_confidence`` of those with G. A rule A -> c holds exactly when a row
    has its antecedent within A, and A and c within its items; the rule's
    support and confidence are the greatest of those rows.
    """
    coded = coded_baskets(lines, min_support, item_cols)
    closed = materialize(closed_codes(coded).select(F.col("codes").alias("all"), F.col("basket_count").alias("n_all")))
    free = materialize(free_codes(coded))
    share = exact_fraction(min_confidence)
    # A set is looked up among the closed ones by its first item.
    pairs = materialize(
        free.withColumn("code", F.element_at("codes", 1))
        .join(closed.withColumn("code", F.explode("all")), "code")
        .where(F.size("all") > F.size("codes"))
        .where(F.forall("codes", lambda c: F.array_contains("all", c)))
        .where(F.col("n_all") * share.denominator >= F.col("basket_count") * share.numerator)
        .select("codes", "basket_count", "n_all", F.array_except("all", "codes").alias("rest"))
    )
    rests = materialize(pairs.select(F.col("rest").alias("codes")).distinct())
    n_rest = extension_counts(coded, rests).select(
        F.col("codes").alias("rest"), F.col("basket_count").alias("n_rest")
    )
    names = materialize(_decoded(coded, rests.unionByName(free.select("codes"))))
    confidence = F.col("n_all") / F.col("basket_count")
    return (
        pairs.join(n_rest, "rest")
        .join(names.withColumnRenamed("items", "antecedent"), "codes")
        .join(names.select(F.col("codes").alias("rest"), F.col("items").alias("consequent")), "rest")
        .select(
            "antecedent",
            "consequent",
            (F.col("n_all") / F.lit(coded.n_baskets)).alias("support"),
            confidence.alias("confidence"),
            (confidence * F.lit(coded.n_baskets) / F.col("n_rest")).alias("lift"),
        )
    )
