"""Frequent itemsets and association rules over BOM-file baskets.

A basket is the set of distinct items of one BOM file; an item is a
(component, material) pair, or a (component, material, status) triple in
the catalog. Thresholds are exact decimals compared on integer counts:
``count * q >= p * B`` for a share ``p/q`` of ``B`` baskets.

One-to-one rules never enumerate itemsets: infrequent items are dropped,
the remaining file-item incidences are self-joined on the file to count
item pairs (map-side partial counts, then one shuffle on the pair), and
each pair yields a rule in both directions. Itemsets of any size come from
MLlib's parallel FP-Growth, and rules with larger antecedents are derived
from those itemsets by joins on the sorted item arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bomlens.config import exact_fraction
from bomlens.staging import materialize

PAIR_ITEM = ("component", "material")


def item_incidence(lines: DataFrame, item_cols: Sequence[str] = PAIR_ITEM) -> DataFrame:
    """Distinct (source_file, item) incidences in long form."""
    return lines.select("source_file", *item_cols).distinct()


def baskets(lines: DataFrame, item_cols: Sequence[str] = PAIR_ITEM) -> DataFrame:
    """One basket per file: its distinct items as sorted structs."""
    return (
        item_incidence(lines, item_cols)
        .groupBy("source_file")
        .agg(F.array_sort(F.collect_list(F.struct(*item_cols))).alias("items"))
        .withColumn("n_items", F.size("items"))
    )


def basket_total(incidence: DataFrame) -> DataFrame:
    """One row: ``n_baskets``, the files holding at least one item."""
    return incidence.select("source_file").distinct().agg(F.count(F.lit(1)).alias("n_baskets"))


def _passes(count: F.Column, share: str, total: F.Column) -> F.Column:
    frac = exact_fraction(share)
    return count * F.lit(frac.denominator) >= total * F.lit(frac.numerator)


def item_basket_counts(incidence: DataFrame, item_cols: Sequence[str] = PAIR_ITEM) -> DataFrame:
    """Baskets holding each item."""
    return incidence.groupBy(*item_cols).agg(F.count(F.lit(1)).alias("basket_count"))


def frequent_items(
    lines: DataFrame, min_support: str = "0.07", item_cols: Sequence[str] = PAIR_ITEM
) -> DataFrame:
    """Items in at least ``min_support`` of the baskets, with support."""
    inc = item_incidence(lines, item_cols)
    return (
        item_basket_counts(inc, item_cols)
        .crossJoin(F.broadcast(basket_total(inc)))
        .filter(_passes(F.col("basket_count"), min_support, F.col("n_baskets")))
        .select(
            *item_cols,
            "basket_count",
            (F.col("basket_count") / F.col("n_baskets")).alias("support"),
        )
    )


def _pair_counts(
    inc: DataFrame, min_support: str, item_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Item counts with B, and the counts of frequent unordered item pairs
    (``a`` < ``b``), both limited to frequent items.

    The incidences and the few frequent items are read in several branches, so
    both are stored: the lines are reduced to incidences once."""
    inc = materialize(inc)
    counts = materialize(
        item_basket_counts(inc, item_cols)
        .crossJoin(F.broadcast(basket_total(inc)))
        .filter(_passes(F.col("basket_count"), min_support, F.col("n_baskets")))
    )
    kept = inc.join(counts.select(*item_cols), list(item_cols), "left_semi")
    a = kept.select("source_file", F.struct(*item_cols).alias("a"))
    b = kept.select("source_file", F.struct(*item_cols).alias("b"))
    pairs = (
        a.join(b, "source_file")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("basket_count"))
        .crossJoin(F.broadcast(basket_total(inc)))
        .filter(_passes(F.col("basket_count"), min_support, F.col("n_baskets")))
    )
    return counts, pairs


def frequent_pairs(
    lines: DataFrame, min_support: str = "0.07", item_cols: Sequence[str] = PAIR_ITEM
) -> DataFrame:
    """Unordered pairs of distinct items held together by at least
    ``min_support`` of the baskets; ``a`` is the smaller item."""
    _, pairs = _pair_counts(item_incidence(lines, item_cols), min_support, item_cols)
    return pairs.select(
        *[F.col(f"a.{c}").alias(f"a_{c}") for c in item_cols],
        *[F.col(f"b.{c}").alias(f"b_{c}") for c in item_cols],
        "basket_count",
        (F.col("basket_count") / F.col("n_baskets")).alias("support"),
    )


def pair_rules(
    lines: DataFrame,
    min_support: str = "0.07",
    min_confidence: str = "0.5",
    item_cols: Sequence[str] = PAIR_ITEM,
) -> DataFrame:
    """One-to-one rules A -> C with support, confidence and lift.

    A rule exists when n(AC) reaches ``min_support`` of the baskets and
    ``min_confidence`` of n(A); A -> C and C -> A are separate rules.
    """
    counts, pairs = _pair_counts(item_incidence(lines, item_cols), min_support, item_cols)
    item_n = counts.select(F.struct(*item_cols).alias("item"), F.col("basket_count").alias("n"))
    both = pairs.select(
        F.col("a").alias("ante"), F.col("b").alias("cons"), "basket_count", "n_baskets"
    ).unionByName(
        pairs.select(F.col("b").alias("ante"), F.col("a").alias("cons"), "basket_count", "n_baskets")
    )
    rules = (
        both.join(item_n.select(F.col("item").alias("ante"), F.col("n").alias("n_ante")), "ante")
        .join(item_n.select(F.col("item").alias("cons"), F.col("n").alias("n_cons")), "cons")
        .filter(_passes(F.col("basket_count"), min_confidence, F.col("n_ante")))
    )
    confidence = F.col("basket_count") / F.col("n_ante")
    return rules.select(
        *[F.col(f"ante.{c}").alias(f"antecedent_{c}") for c in item_cols],
        *[F.col(f"cons.{c}").alias(f"consequent_{c}") for c in item_cols],
        (F.col("basket_count") / F.col("n_baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence * F.col("n_baskets") / F.col("n_cons")).alias("lift"),
    )


def decode_rules(rules: DataFrame, consequent_cols: Sequence[str] = ("material",)) -> DataFrame:
    """The rules report projection: the antecedent's component and the
    consequent's other fields. Rows need not be real pairs and may repeat."""
    return rules.select(
        F.col("antecedent_component").alias("component"),
        *[F.col(f"consequent_{c}").alias(c) for c in consequent_cols],
        "support",
        "confidence",
        "lift",
    )


def _item_schema(item_cols: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in item_cols])


def frequent_itemsets(
    spark: SparkSession,
    lines: DataFrame,
    min_support: str = "0.07",
    item_cols: Sequence[str] = PAIR_ITEM,
) -> DataFrame:
    """All frequent itemsets of any size, by MLlib's parallel FP-Growth.

    MLlib keeps an itemset when its count reaches ceil(minSupport * B); to
    make that the exact decimal threshold, the minimum count is computed
    in integers and passed as (min_count - 0.5) / B. Only basket counts are
    brought to the driver.

    No frequent itemset holds an infrequent item, so baskets are built from
    frequent items alone: what MLlib stores and reads is a small part of the
    lines. Baskets without any such item support nothing and count only in B.
    """
    from pyspark.ml.fpm import FPGrowth

    item_type = T.ArrayType(_item_schema(item_cols))
    empty_schema = T.StructType(
        [
            T.StructField("items", item_type),
            T.StructField("size", T.IntegerType()),
            T.StructField("basket_count", T.LongType()),
            T.StructField("support", T.DoubleType()),
        ]
    )
    inc = item_incidence(lines, item_cols).select("source_file", F.struct(*item_cols).alias("item"))
    n_baskets = inc.select("source_file").distinct().count()
    min_count = min_count_for(min_support, n_baskets)
    if n_baskets == 0 or min_count > n_baskets:
        return spark.createDataFrame([], empty_schema)
    frequent = inc.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    bask = materialize(
        inc.join(frequent, "item", "left_semi")
        .groupBy("source_file")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .select("items")
    )
    n_supporting = bask.count()
    if n_supporting == 0:
        return spark.createDataFrame([], empty_schema)
    model = FPGrowth(
        itemsCol="items",
        minSupport=(min_count - 0.5) / n_supporting,
        minConfidence=1.0,
    ).fit(bask)
    return model.freqItemsets.select(
        F.array_sort("items").cast(item_type).alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("long").alias("basket_count"),
        (F.col("freq") / F.lit(n_baskets)).alias("support"),
    )


def association_rules(
    itemsets: DataFrame,
    n_baskets: int,
    min_confidence: str = "0.5",
    item_cols: Sequence[str] = PAIR_ITEM,
) -> DataFrame:
    """Rules A -> c with one consequent item, from frequent itemsets.

    Each itemset S of two or more items gives a candidate rule per item c
    of S with antecedent S minus c; n(A) and n({c}) are joined in from the
    itemsets by their sorted item arrays (every subset of a frequent
    itemset is frequent).
    """
    frac = exact_fraction(min_confidence)
    sets = itemsets.select("items", "basket_count")
    candidates = (
        itemsets.filter(F.col("size") >= 2)
        .select("items", F.col("basket_count").alias("n_rule"), F.explode("items").alias("cons"))
        .select(
            F.filter("items", lambda x: x != F.col("cons")).alias("antecedent"),
            "cons",
            "n_rule",
        )
    )
    rules = (
        candidates.join(
            sets.select(F.col("items").alias("antecedent"), F.col("basket_count").alias("n_ante")),
            "antecedent",
        )
        .join(
            itemsets.filter(F.col("size") == 1).select(
                F.element_at("items", 1).alias("cons"), F.col("basket_count").alias("n_cons")
            ),
            "cons",
        )
        .filter(
            F.col("n_rule") * F.lit(frac.denominator) >= F.col("n_ante") * F.lit(frac.numerator)
        )
    )
    confidence = F.col("n_rule") / F.col("n_ante")
    return rules.select(
        "antecedent",
        *[F.col(f"cons.{c}").alias(f"consequent_{c}") for c in item_cols],
        (F.col("n_rule") / F.lit(n_baskets)).alias("support"),
        confidence.alias("confidence"),
        (confidence * F.lit(n_baskets) / F.col("n_cons")).alias("lift"),
    )


def min_count_for(share: str, total: int) -> int:
    """Smallest integer count reaching ``share`` of ``total`` exactly."""
    frac = exact_fraction(share)
    return max(1, -(-(frac.numerator * total) // frac.denominator))
