"""Pair metrics: file counts, support and confidence of component-material pairs.

A BOM file is counted once per pair however often the pair repeats in it,
and members sharing a base name count as one file. All counts rest on the
distinct (component, material, source_file) incidences of ``pair_files``.

Every aggregation here is hash-partitioned on its full grouping key with
map-side partial aggregation, so a component on a tenth of all rows is
pre-counted inside each task and never lands on one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.text import round5
from bomlens.operators.ingest import HISTORICAL, INCOMING

PAIR = ["component", "material"]


def file_total(lines: DataFrame) -> DataFrame:
    """One row: ``n_files``, the distinct source files keeping a line (N)."""
    return _file_total_of(lines.select("source_file"))


def _file_total_of(incidences: DataFrame) -> DataFrame:
    return (
        incidences.select("source_file")
        .distinct()
        .agg(F.count(F.lit(1)).alias("n_files"))
    )


def pair_files(lines: DataFrame) -> DataFrame:
    """Distinct (component, material, source_file) incidences."""
    return lines.select(*PAIR, "source_file").distinct()


def pair_file_counts(lines: DataFrame) -> DataFrame:
    """``file_occurrence``: distinct files holding each pair."""
    return (
        pair_files(lines)
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("file_occurrence"))
    )


def component_totals(lines: DataFrame) -> DataFrame:
    """``component_total``: distinct files using each component with any
    material. A file with two materials for a component counts once."""
    return _component_totals_of(lines)


def _component_totals_of(incidences: DataFrame) -> DataFrame:
    return (
        incidences.select("component", "source_file")
        .distinct()
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("component_total"))
    )


def pair_metrics(lines: DataFrame) -> DataFrame:
    """Support and confidence of every pair over all the given lines.

    support = round5(file_occurrence / N), confidence =
    round5(file_occurrence / component_total), and their sum is taken
    before rounding. N is a one-row aggregate joined by broadcast.

    File counts, component totals and N each aggregate the distinct
    incidences on their own key, so callers pass lines that are cheap to
    read three times (a stored copy, of which each reads two or three columns).
    """
    return metrics_of_incidences(pair_files(lines))


def metrics_of_incidences(incidences: DataFrame) -> DataFrame:
    """``pair_metrics`` from the distinct incidences of ``pair_files``."""
    n_files = _file_total_of(incidences)
    pair_counts = incidences.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("file_occurrence"))
    counts = pair_counts.join(_component_totals_of(incidences), "component")
    return with_rates(counts.crossJoin(F.broadcast(n_files)))


def with_rates(counts: DataFrame, *others: str | F.Column) -> DataFrame:
    """Pair metrics from file_occurrence, component_total and n_files, after
    the ``others`` of the columns."""
    raw_support = F.col("file_occurrence") / F.col("n_files")
    raw_confidence = F.col("file_occurrence") / F.col("component_total")
    return counts.select(
        *others,
        *PAIR,
        "file_occurrence",
        "component_total",
        round5(raw_support).alias("support"),
        round5(raw_confidence).alias("confidence"),
        round5(raw_support + raw_confidence).alias("support_confidence_sum"),
    )


def pair_line_counts(lines: DataFrame) -> DataFrame:
    """``total_count``: lines (not files) per pair."""
    return lines.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("total_count"))


def load_order() -> F.Column:
    """Load order of a line: archive order, then row order."""
    return F.struct("delivery_no", "member_seq", "row_no", "member_id")


def _line_values() -> F.Column:
    return F.struct("description", "source_file", "source_type", "member_id", "row_no")


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each pair in load order, with its description as
    stored (possibly empty) and its file."""
    return (
        lines.groupBy(*PAIR)
        .agg(F.min_by(_line_values(), load_order()).alias("first"))
        .select(*PAIR, "first.*")
    )


def pair_summary(lines: DataFrame) -> DataFrame:
    """Line-level facts of every pair in one aggregation.

    ``total_count``; the first line overall, the first history line and the
    first incoming line (structs of the fields of ``load_order`` and
    description, source_file, source_type); and whether history or the inbox
    holds the pair.
    The reports are built from this one shuffle of the lines.
    """
    is_history = F.col("source_type") == F.lit(HISTORICAL)
    is_incoming = F.col("source_type") == F.lit(INCOMING)
    # Ordered by load order, which comes first; every line has one of the two
    # types, so the first line overall is the first of both and not shuffled.
    line = F.struct(
        "delivery_no", "member_seq", "row_no", "member_id", "description", "source_file", "source_type"
    )
    return (
        lines.groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            F.min(F.when(is_history, line)).alias("first_history"),
            F.min(F.when(is_incoming, line)).alias("first_incoming"),
            F.bool_or(is_history).alias("in_history"),
            F.bool_or(is_incoming).alias("in_incoming"),
        )
        .withColumn("first", F.least("first_history", "first_incoming"))
    )


def where_used(lines: DataFrame) -> DataFrame:
    """The files using each pair, sorted by code point and joined with
    ", ", and their number. Built from the distinct incidences, so each
    file name enters the list once."""
    return files_of_incidences(pair_files(lines))


def files_of_incidences(incidences: DataFrame) -> DataFrame:
    """``where_used`` from the distinct incidences of ``pair_files``."""
    return (
        incidences.groupBy(*PAIR)
        .agg(
            F.array_join(F.array_sort(F.collect_list("source_file")), ", ").alias("source_files"),
            F.count(F.lit(1)).alias("n_files"),
        )
    )
