"""Intake audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomlens.operators import audit
from bomlens.plans.common import BomTables


def pair_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery in which each pair first appeared."""
    t = BomTables.load(spark, tables_dir)
    return audit.pair_first_seen(t.clean_lines(), t.bom_files)


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-archive intake summary."""
    t = BomTables.load(spark, tables_dir)
    return audit.delivery_summary(t.landed_lines(), t.bom_files)


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names held by more than one member."""
    return audit.resent_files(BomTables.load(spark, tables_dir).bom_files)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated within one member."""
    return audit.duplicate_lines(BomTables.load(spark, tables_dir).clean_lines())


def key_cardinality_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys of the clean lines."""
    return audit.key_cardinality_estimate(BomTables.load(spark, tables_dir).clean_lines())


def unmatched_watch_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-list ids that match no component."""
    t = BomTables.load(spark, tables_dir)
    return audit.unmatched_watch_items(t.clean_lines(), t.watch_list())
