"""Buyer alerts: risky orders, forgotten items, material switches, supply
exposure and shifts in rarity.

All rest on distinct (pair, file) incidences, so a line repeated in a
file changes nothing, and every grouping has the full pair or file in its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.functions.text import round5
from bomlens.operators.classify import CRITICAL, NEW, RARE, two_way_status, with_critical_flag
from bomlens.operators.ingest import HISTORICAL, INCOMING
from bomlens.operators.metrics import PAIR, pair_metrics
from bomlens.operators.prune import pair_status_from


def order_risk(lines: DataFrame, watch_ids: DataFrame, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """How unusual the pairs of each incoming BOM file are.

    ``risk_score`` is 1 - m / 2, with m the mean of support plus confidence
    over the file's distinct incoming pairs: 0 for pairs that every file
    uses, near 1 for pairs seen hardly anywhere. The rounded sums are added
    as whole numbers of their last decimal, so reruns agree to the last bit.
    """
    metrics = pair_metrics(lines)
    presence = lines.groupBy(*PAIR).agg(
        F.bool_or(F.col("source_type") == HISTORICAL).alias("in_history")
    )
    pairs = with_critical_flag(
        metrics.join(pair_status_from(presence, metrics, cfg), PAIR).select(
            *PAIR,
            "status",
            F.round(F.col("support_confidence_sum") * 100_000).cast("long").alias("units"),
        ),
        watch_ids,
        cfg,
    )
    orders = lines.filter(F.col("source_type") == INCOMING).select("source_file", *PAIR).distinct()
    mean = F.sum("units") / (F.count("*") * 100_000)
    return orders.join(pairs, PAIR).groupBy("source_file").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("status") == NEW).alias("n_new"),
        F.count_if(F.col("status") == RARE).alias("n_rare"),
        F.count_if(F.col("critical_flag") == CRITICAL).alias("n_critical"),
        (1 - mean / 2).alias("risk_score"),
    )


def material_switches(lines: DataFrame) -> DataFrame:
    """New incoming pairs of components that history knows in another
    material, beside the material most historical files use (the smallest
    one among equals): a typing error or a real change of material."""
    is_history = F.col("source_type") == HISTORICAL
    is_incoming = F.col("source_type") == INCOMING
    pairs = (
        lines.select(*PAIR, "source_type", "source_file")
        .distinct()
        .groupBy(*PAIR)
        .agg(F.count_if(is_history).alias("past_files"), F.count_if(is_incoming).alias("incoming_files"))
    )
    usual = (
        pairs.filter("past_files > 0")
        .groupBy("component")
        .agg(F.min(F.struct((-F.col("past_files")).alias("rank"), "material")).alias("top"))
    )
    known = (
        lines.filter(is_history)
        .select("component", "source_file")
        .distinct()
        .groupBy("component")
        .agg(F.count("*").alias("component_files"))
    )
    return (
        pairs.filter("past_files = 0 and incoming_files > 0")
        .join(usual.join(known, "component"), "component")
        .select(
            *PAIR,
            "incoming_files",
            F.col("top.material").alias("usual_material"),
            (-F.col("top.rank")).alias("usual_files"),
            "component_files",
            (-F.col("top.rank") / F.col("component_files")).alias("usual_share"),
        )
    )


def _file_growth(lines: DataFrame) -> DataFrame:
    """One row: ``steps``, an entry per delivery with lines, with the number
    of distinct files before and after it. There are as few as archives."""
    gained = (
        lines.groupBy("source_file")
        .agg(F.min("delivery_no").alias("delivery_no"))
        .groupBy("delivery_no")
        .agg(F.count("*").alias("gained"))
    )
    upto = Window.orderBy("delivery_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (
        lines.groupBy("delivery_no")
        .agg(F.bool_or(F.col("source_type") == INCOMING).alias("inbox"))
        .join(gained, "delivery_no", "left")
        .withColumn("gained", F.coalesce("gained", F.lit(0)))
        .withColumn("n_after", F.sum("gained").over(upto))
        .withColumn("n_before", F.col("n_after") - F.col("gained"))
    )
    return steps.agg(
        F.collect_list(F.struct("delivery_no", "inbox", "n_before", "n_after")).alias("steps")
    )


def rarity_changes(lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """Known pairs that an inbox delivery makes rare, or stops being rare.

    A file counts from the first delivery that brings the pair in it. A pair
    that a delivery lacks can still change, since the number of files grows.
    """
    gained = (
        lines.groupBy(*PAIR, "source_file")
        .agg(F.min("delivery_no").alias("delivery_no"))
        .groupBy(*PAIR, "delivery_no")
        .agg(F.count("*").alias("n"))
        .groupBy(*PAIR)
        .agg(F.map_from_entries(F.collect_list(F.struct("delivery_no", "n"))).alias("gained"))
    )
    upto = (
        Window.partitionBy(*PAIR)
        .orderBy("delivery_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    states = (
        gained.crossJoin(F.broadcast(_file_growth(lines)))
        .select(*PAIR, "gained", F.inline("steps"))
        .withColumn("n", F.coalesce(F.try_element_at("gained", F.col("delivery_no")), F.lit(0)))
        .withColumn("after", F.sum("n").over(upto))
        .withColumn("before", F.col("after") - F.col("n"))
        .filter("inbox and before > 0")
        .withColumn("support_before", round5(F.col("before") / F.col("n_before")))
        .withColumn("support_after", round5(F.col("after") / F.col("n_after")))
    )
    return states.select(
        "delivery_no",
        *PAIR,
        "support_before",
        "support_after",
        two_way_status(F.col("support_before"), cfg.rarity_threshold).alias("status_before"),
        two_way_status(F.col("support_after"), cfg.rarity_threshold).alias("status_after"),
    ).filter("status_before != status_after")


def missing_companions(lean_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Items that usually come along with what an incoming file orders, but are
    absent from it.

    ``rules`` are one-to-one rules (``mining.pair_rules``). One row per incoming
    file and item C that it lacks although it holds the antecedent of ``n_rules``
    rules to C; ``confidence`` is the greatest of theirs. ``other_material`` tells
    that the file has C's component in another material.
    """
    orders = lean_lines.where(F.col("source_type") == INCOMING).select("source_file", *PAIR).distinct()
    expected = (
        orders.join(
            rules.select(
                F.col("antecedent_component").alias("component"),
                F.col("antecedent_material").alias("material"),
                *[F.col(f"consequent_{c}").alias(f"_{c}") for c in PAIR],
                "confidence",
            ),
            PAIR,
        )
        .groupBy("source_file", *[F.col(f"_{c}").alias(c) for c in PAIR])
        .agg(F.count(F.lit(1)).alias("n_rules"), F.max("confidence").alias("confidence"))
    )
    exchanged = orders.select("source_file", "component").distinct().withColumn("other_material", F.lit(True))
    return (
        expected.join(orders, ["source_file", *PAIR], "left_anti")
        .join(exchanged, ["source_file", "component"], "left")
        .select(
            "source_file",
            *PAIR,
            "n_rules",
            "confidence",
            F.coalesce("other_material", F.lit(False)).alias("other_material"),
        )
    )


def material_exposure(lines: DataFrame, watch_ids: DataFrame) -> DataFrame:
    """What a shortage of each material would stop.

    A component is bound to a material when no line has it with any other.
    Counts per material its files and components, the bound components, the
    critical ones of them, and the files with at least one bound component.
    """
    incidences = lines.select(*PAIR, "source_file").distinct()
    pairs = incidences.select(*PAIR).distinct()
    single = pairs.groupBy("component").agg((F.count(F.lit(1)) == 1).alias("bound"))
    components = with_critical_flag(single, watch_ids)
    critical = F.col("bound") & (F.col("critical_flag") == CRITICAL)
    of_components = (
        pairs.join(components, "component")
        .groupBy("material")
        .agg(
            F.count(F.lit(1)).alias("n_components"),
            F.count_if("bound").alias("n_bound"),
            F.count_if(critical).alias("n_bound_critical"),
        )
    )
    of_files = (
        incidences.join(single, "component")
        .groupBy("material", "source_file")
        .agg(F.bool_or("bound").alias("stopped"))
        .groupBy("material")
        .agg(F.count(F.lit(1)).alias("n_files"), F.count_if("stopped").alias("n_files_stopped"))
    )
    return of_files.join(of_components, "material").select(
        "material", "n_files", "n_components", "n_bound", "n_bound_critical", "n_files_stopped"
    )
