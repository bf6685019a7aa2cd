"""Ingest queries: members, header gate, clean lines and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomlens.operators import ingest
from bomlens.plans.common import BomTables


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members that count as BOM workbooks."""
    return ingest.archive_members(BomTables.load(spark, tables_dir).bom_files)


def conforming_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable members whose header carries both required columns."""
    return ingest.conforming_files(BomTables.load(spark, tables_dir).bom_files)


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept members that yield no lines, with the reason."""
    return ingest.skipped_files(BomTables.load(spark, tables_dir).bom_files)


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-mode clean BOM lines."""
    return BomTables.load(spark, tables_dir).clean_lines()


def clean_lines_lean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lean-mode clean BOM lines (descriptions never read)."""
    return BomTables.load(spark, tables_dir).clean_lines_lean()


def dropped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows full mode drops, with the reason."""
    t = BomTables.load(spark, tables_dir)
    return ingest.dropped_lines(t.bom_files, t.bom_lines)


def component_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw component texts and their canonical codes."""
    t = BomTables.load(spark, tables_dir)
    return ingest.component_codes(t.bom_files, t.bom_lines)


def watch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised critical-component ids."""
    return BomTables.load(spark, tables_dir).watch_list()
