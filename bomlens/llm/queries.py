"""The corpus operators over a folder of tables, with production parameters.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns
the operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomlens.llm import (
    collocations,
    cotraining,
    decontaminate,
    licenses,
    mixing,
    near_dup,
    perspectives,
    sanitise,
    secret_scan,
    toxicity,
    weak_rules,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, by its words and by its metadata."""
    return cotraining.quality_scores(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences each document names."""
    return licenses.detect_licenses(table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return near_dup.near_duplicates(table(spark, tables_dir, "documents"), threshold_percent=85)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the weighted quality rules keep."""
    return weak_rules.quality_rules(table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, and the terms that disclose it."""
    return sanitise.personal_data_report(table(spark, tables_dir, "documents"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages."""
    return decontaminate.contamination_report(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.toxicity_scores(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix of sources takes each document."""
    return mixing.mixing_plan(table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, live ones told from copied examples."""
    return secret_scan.secret_report(table(spark, tables_dir, "documents"))


def rotated_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a chat example from each participant's side."""
    return perspectives.rotated_dialogues(table(spark, tables_dir, "conversations"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
