"""Pair metrics, labels and the screening and catalog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomlens.operators import classify, metrics, reports
from bomlens.plans.common import BomTables


def file_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N: distinct BOM files keeping a clean line."""
    return metrics.file_total(BomTables.load(spark, tables_dir).clean_lines())


def pair_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (pair, file) incidences."""
    return metrics.pair_files(BomTables.load(spark, tables_dir).clean_lines())


def pair_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per pair."""
    return metrics.pair_file_counts(BomTables.load(spark, tables_dir).clean_lines())


def component_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per component."""
    return metrics.component_totals(BomTables.load(spark, tables_dir).clean_lines())


def pair_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support and confidence of every pair."""
    return metrics.pair_metrics(BomTables.load(spark, tables_dir).landed_lines())


def first_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First line of each pair in load order."""
    return metrics.first_lines(BomTables.load(spark, tables_dir).clean_lines())


def pair_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per pair."""
    return metrics.pair_line_counts(BomTables.load(spark, tables_dir).clean_lines())


def where_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files using each pair, as a sorted list."""
    return metrics.where_used(BomTables.load(spark, tables_dir).clean_lines())


def critical_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical or Safe per component."""
    t = BomTables.load(spark, tables_dir)
    return classify.critical_flags(t.clean_lines(), t.watch_list())


def newness_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming pairs marked new when history lacks them."""
    return classify.newness_marks(BomTables.load(spark, tables_dir).clean_lines())


def novel_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming lines of pairs history has never seen."""
    return classify.novel_lines(BomTables.load(spark, tables_dir).landed_lines())


def _report(name: str):
    build = getattr(reports, name)

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = BomTables.load(spark, tables_dir)
        return build(t.landed_lines(), t.watch_list())

    run.__name__ = name
    run.__doc__ = build.__doc__
    return run


historical_report = _report("historical_report")
incoming_report = _report("incoming_report")
merged_report = _report("merged_report")
total_count_report = _report("total_count_report")
pair_catalog = _report("pair_catalog")


def new_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of pairs history has never seen."""
    return reports.new_pairs(pair_catalog(spark, tables_dir))


def rare_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early-warning list of rare known pairs."""
    return reports.rare_pairs(pair_catalog(spark, tables_dir))


def critical_new_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New pairs on critical components."""
    return reports.critical_new_pairs(pair_catalog(spark, tables_dir))


def priority_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs ranked by support plus confidence."""
    return reports.priority_summary(pair_metrics(spark, tables_dir))


def merged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean line, incoming lines highlighted."""
    return reports.merged_lines(BomTables.load(spark, tables_dir).clean_lines())
