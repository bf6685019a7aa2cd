"""Rule mining over the history and the catalog's pruned slice."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.operators import closed_sets, ingest, mining, prune
from bomlens.operators.ingest import HISTORICAL
from bomlens.plans.common import BomTables, materialize


def history_lean_lines(t: BomTables, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lean-mode lines of the history archive: the rules' input."""
    return t.clean_lines_lean(cfg).filter(F.col("source_type") == HISTORICAL)


def landed_history_lean_lines(t: BomTables, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """``history_lean_lines`` written once, for the mining plans that read
    the incidences in several branches (item counts, pair self-join, B)."""
    return materialize(history_lean_lines(t, cfg))


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket of distinct items per historical BOM file."""
    return mining.baskets(history_lean_lines(BomTables.load(spark, tables_dir)))


def item_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which historical BOM file holds which item."""
    return mining.item_incidence(history_lean_lines(BomTables.load(spark, tables_dir)))


def frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items in at least 7% of historical BOM files."""
    return mining.frequent_items(landed_history_lean_lines(BomTables.load(spark, tables_dir)))


def frequent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs together in at least 7% of historical BOM files."""
    return mining.frequent_pairs(landed_history_lean_lines(BomTables.load(spark, tables_dir)))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets of any size over the historical baskets."""
    return mining.frequent_itemsets(spark, landed_history_lean_lines(BomTables.load(spark, tables_dir)))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with one consequent and antecedents of any size."""
    lines = landed_history_lean_lines(BomTables.load(spark, tables_dir))
    itemsets = materialize(mining.frequent_itemsets(spark, lines))
    n_baskets = mining.basket_total(mining.item_incidence(lines)).first()["n_baskets"]
    return mining.association_rules(itemsets, n_baskets)


def pair_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-to-one rules between items of the historical baskets."""
    return mining.pair_rules(landed_history_lean_lines(BomTables.load(spark, tables_dir)))


def historical_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules report over the whole history."""
    return mining.decode_rules(pair_rules(spark, tables_dir))


def first_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five members of the history archive."""
    return prune.first_files(BomTables.load(spark, tables_dir).bom_files, DEFAULT_CONFIG.rules_max_files)


def rules_lines(t: BomTables, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lean lines of the rules job's members only. The member cap is
    applied before any row is joined or decoded: sheet rows of other members
    are dropped where they are read, none is shuffled."""
    members = F.broadcast(prune.first_files(t.bom_files, cfg.rules_max_files, cfg).select("member_id"))
    capped = t.bom_files.join(members, "member_id", "left_semi")
    rows = t.bom_lines.join(members, "member_id", "left_semi")
    return ingest.clean_lines_lean(capped, rows, cfg).filter(
        F.col("source_type") == HISTORICAL
    )


def rules_report(t: BomTables, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-to-one rules over the capped members, decoded."""
    rules = mining.pair_rules(materialize(rules_lines(t, cfg)), cfg.rules_min_support, cfg.rules_min_confidence)
    return mining.decode_rules(rules)


def status_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean line tagged with its pair's catalog status."""
    return prune.status_items(BomTables.load(spark, tables_dir).landed_lines())


def line_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per component, material and file."""
    return prune.line_value_counts(BomTables.load(spark, tables_dir).landed_lines())


def decile_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys in the top decile of line counts."""
    lines = BomTables.load(spark, tables_dir).landed_lines()
    return prune.decile_keys(prune.line_value_counts(lines), DEFAULT_CONFIG.catalog_quantile)


def catalog_slice(t: BomTables, cfg: BomConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The catalog's pruning chain over the clean lines of a folder."""
    return pruning_chain(t.landed_lines(cfg), cfg)


def pruning_chain(
    lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG, status: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The catalog's pruning chain over ``lines``, stage by stage.

    Each stage is materialized before the next reads it several times, so
    no stage recomputes the ones before it. ``status`` is the pair status
    of ``lines`` when the caller has already built it.
    """
    items = prune.status_items(lines, cfg, status)
    keys = materialize(prune.decile_keys(prune.line_value_counts(lines), cfg.catalog_quantile))
    pruned = materialize(prune.top_decile_lines(items, keys))
    files = materialize(prune.top_files(pruned, cfg.catalog_top_files))
    mined = materialize(prune.frequent_item_lines(pruned, files, cfg.catalog_min_support))
    return {
        "lines": lines,
        "status_items": items,
        "decile_keys": keys,
        "top_decile_lines": pruned,
        "top_files": files,
        "frequent_item_lines": mined,
    }


def catalog_rules(mined: DataFrame, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """Status-aware one-to-one rules over the mined lines, decoded to the
    antecedent's component and the consequent's material and status."""
    rules = mining.pair_rules(
        mined, cfg.catalog_min_support, cfg.catalog_min_confidence, prune.STATUS_ITEM
    )
    return mining.decode_rules(rules, ("material", "status"))


def top_decile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose component, material and file are all top-decile."""
    return catalog_slice(BomTables.load(spark, tables_dir))["top_decile_lines"]


def top_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files with most lines left after pruning."""
    return catalog_slice(BomTables.load(spark, tables_dir))["top_files"]


def frequent_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pruned lines of the selected files with frequent status items."""
    return catalog_slice(BomTables.load(spark, tables_dir))["frequent_item_lines"]


def status_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rules between status items of the mined files."""
    return catalog_rules(catalog_slice(BomTables.load(spark, tables_dir))["frequent_item_lines"])


def catalog_rules_all_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rules between status items of every file left after pruning."""
    cfg = replace(DEFAULT_CONFIG, catalog_top_files=None)
    return catalog_rules(catalog_slice(BomTables.load(spark, tables_dir), cfg)["frequent_item_lines"], cfg)


def closed_status_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed frequent itemsets of status items over every file left after
    pruning; they stand for all frequent itemsets, whatever their size."""
    cfg = replace(DEFAULT_CONFIG, catalog_top_files=None)
    mined = catalog_slice(BomTables.load(spark, tables_dir), cfg)["frequent_item_lines"]
    return closed_sets.closed_itemsets(mined, cfg.catalog_min_support, prune.STATUS_ITEM)


def rule_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history's association rules without those that follow from others."""
    lines = history_lean_lines(BomTables.load(spark, tables_dir))
    return closed_sets.rule_basis(lines, DEFAULT_CONFIG.rules_min_support, DEFAULT_CONFIG.rules_min_confidence)
