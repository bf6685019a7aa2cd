"""Screening and catalog reports over history plus incoming BOM lines.

All reports rest on two pair-level tables, built once from the lines:

* ``metrics`` (``pair_metrics``): file counts, support and confidence;
* ``summary`` (``pair_summary``): line counts, first lines, presence.

The where-used lists come from the ``incidences`` behind the metrics. Both hold one row per pair, far fewer rows than there are lines, so the
report joins on the pair key are cheap; the watch list is broadcast when
its size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.operators.classify import (
    CRITICAL,
    NEW,
    RARE,
    three_way_status,
    two_way_status,
    with_critical_flag,
)
from bomlens.operators.ingest import INCOMING
from bomlens.operators.metrics import (
    PAIR,
    files_of_incidences,
    metrics_of_incidences,
    pair_files,
    pair_summary,
)
from bomlens.operators.ordering import with_global_rank

METRIC_COLUMNS = [
    "file_occurrence",
    "component_total",
    "support",
    "confidence",
    "support_confidence_sum",
]


@dataclass(frozen=True)
class PairFacts:
    """The pair-level tables every report is built from."""

    lines: DataFrame
    metrics: DataFrame
    summary: DataFrame
    incidences: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "PairFacts":
        incidences = pair_files(lines)
        return cls(lines, metrics_of_incidences(incidences), pair_summary(lines), incidences)


def _facts(lines_or_facts: DataFrame | PairFacts) -> PairFacts:
    if isinstance(lines_or_facts, PairFacts):
        return lines_or_facts
    return PairFacts.of(lines_or_facts)


def historical_report(
    lines: DataFrame | PairFacts, watch_ids: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each pair seen in history, shown by its first history line, with
    metrics over history plus inbox and the two-way status."""
    facts = _facts(lines)
    rows = facts.summary.filter("in_history").select(*PAIR, "first_history.*")
    rows = with_critical_flag(rows, watch_ids, cfg).join(facts.metrics, PAIR)
    return rows.select(
        *PAIR,
        "description",
        "source_file",
        "source_type",
        "critical_flag",
        *METRIC_COLUMNS,
        two_way_status(F.col("support"), cfg.rarity_threshold).alias("status"),
    )


def incoming_report(
    lines: DataFrame | PairFacts, watch_ids: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each pair of the inbox, known pairs included, shown by its first
    incoming line, with newness and the three-way status."""
    facts = _facts(lines)
    rows = facts.summary.filter("in_incoming").select(
        *PAIR, "first_incoming.*", (~F.col("in_history")).alias("is_new")
    )
    rows = with_critical_flag(rows, watch_ids, cfg).join(facts.metrics, PAIR)
    return rows.select(
        *PAIR,
        "description",
        "source_file",
        "source_type",
        "critical_flag",
        "is_new",
        *METRIC_COLUMNS,
        three_way_status(F.col("is_new"), F.col("support"), cfg.rarity_threshold).alias(
            "status"
        ),
    )


def merged_report(
    lines: DataFrame | PairFacts, watch_ids: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Historical and incoming report rows stacked; incoming rows are
    highlighted and historical rows carry a null ``is_new``."""
    facts = _facts(lines)
    stacked = historical_report(facts, watch_ids, cfg).unionByName(
        incoming_report(facts, watch_ids, cfg), allowMissingColumns=True
    )
    return stacked.select(
        *PAIR,
        "description",
        "source_file",
        "source_type",
        "critical_flag",
        "is_new",
        *METRIC_COLUMNS,
        "status",
        (F.col("source_type") == F.lit(INCOMING)).alias("highlight"),
    )


def total_count_report(
    lines: DataFrame | PairFacts, watch_ids: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Line count per pair with the first description, critical flag,
    metrics and two-way status (never New)."""
    facts = _facts(lines)
    rows = facts.summary.select(*PAIR, "total_count", F.col("first.description").alias("description"))
    rows = with_critical_flag(rows, watch_ids, cfg).join(facts.metrics, PAIR)
    return rows.select(
        *PAIR,
        "total_count",
        "description",
        "critical_flag",
        *METRIC_COLUMNS,
        two_way_status(F.col("support"), cfg.rarity_threshold).alias("status"),
    )


def pair_catalog(
    lines: DataFrame | PairFacts, watch_ids: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per pair: files, metrics, where-used list, first
    description, critical flag and three-way status; New rows highlighted."""
    facts = _facts(lines)
    rows = (
        facts.summary.select(
            *PAIR,
            F.col("first.description").alias("description"),
            (~F.col("in_history")).alias("is_new"),
        )
        .join(facts.metrics, PAIR)
        .join(files_of_incidences(facts.incidences).drop("n_files"), PAIR)
    )
    rows = with_critical_flag(rows, watch_ids, cfg)
    status = three_way_status(F.col("is_new"), F.col("support"), cfg.rarity_threshold)
    return rows.select(
        *PAIR,
        "file_occurrence",
        "support",
        "confidence",
        "source_files",
        "description",
        "critical_flag",
        status.alias("status"),
        (status == F.lit(NEW)).alias("highlight"),
    )


def new_pairs(catalog: DataFrame) -> DataFrame:
    """Catalog rows of pairs the history has never seen."""
    return catalog.filter(F.col("status") == NEW).drop("highlight")


def rare_pairs(catalog: DataFrame) -> DataFrame:
    """Catalog rows of known pairs used in under the rarity share of files."""
    return catalog.filter(F.col("status") == RARE).select(
        *PAIR, "file_occurrence", "support", "source_files", "critical_flag"
    )


def critical_new_pairs(catalog: DataFrame) -> DataFrame:
    """New pairs on critical components: the rows to review first."""
    return new_pairs(catalog).filter(F.col("critical_flag") == CRITICAL).select(
        *PAIR, "file_occurrence", "support", "source_files", "description"
    )


def priority_summary(metrics: DataFrame) -> DataFrame:
    """Every pair ranked by support plus confidence, highest first; ties
    by component, then material."""
    ranked = with_global_rank(
        metrics,
        [F.col("support_confidence_sum").desc(), F.col("component").asc(), F.col("material").asc()],
        "priority_rank",
    )
    return ranked.select(
        "priority_rank",
        *PAIR,
        "file_occurrence",
        "support",
        "confidence",
        "support_confidence_sum",
    )


def merged_lines(lines: DataFrame) -> DataFrame:
    """Every clean line of history and inbox; incoming lines highlighted."""
    return lines.select(
        "member_id",
        "row_no",
        *PAIR,
        "description",
        "source_file",
        "source_type",
        (F.col("source_type") == F.lit(INCOMING)).alias("highlight"),
    )
