"""Intake audits: deliveries, re-sent files, repeated lines, key sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.operators.ingest import archive_members, skipped_files
from bomlens.operators.metrics import PAIR


def archives(bom_files: DataFrame) -> DataFrame:
    """One row per archive: delivery number, name, arrival and member count."""
    return bom_files.groupBy("delivery_no").agg(
        F.min("archive").alias("archive"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_members"),
    )


def pair_first_seen(lines: DataFrame, bom_files: DataFrame) -> DataFrame:
    """When each pair first appeared: the smallest delivery with a line of
    it (0 is the initial history), that archive's arrival time, and the
    number of deliveries holding it."""
    per_pair = lines.groupBy(*PAIR).agg(
        F.min("delivery_no").alias("first_delivery"),
        F.count_distinct("delivery_no").alias("n_deliveries"),
    )
    arrivals = archives(bom_files).select(
        F.col("delivery_no").alias("first_delivery"),
        F.col("received_at").alias("first_received_at"),
    )
    return per_pair.join(arrivals, "first_delivery", "left").select(
        *PAIR, "first_delivery", "first_received_at", "n_deliveries"
    )


def delivery_summary(lines: DataFrame, bom_files: DataFrame) -> DataFrame:
    """Per-archive intake: members, kept and skipped files, clean lines,
    files, pairs, and pairs first seen in that delivery."""
    base = archives(bom_files)
    kept = archive_members(bom_files).groupBy("delivery_no").agg(
        F.count(F.lit(1)).alias("n_kept")
    )
    skipped = skipped_files(bom_files).groupBy("delivery_no").agg(
        F.count(F.lit(1)).alias("n_skipped")
    )
    n_lines = lines.groupBy("delivery_no").agg(F.count(F.lit(1)).alias("n_lines"))
    n_files = (
        lines.select("delivery_no", "source_file")
        .distinct()
        .groupBy("delivery_no")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    n_pairs = (
        lines.select("delivery_no", *PAIR)
        .distinct()
        .groupBy("delivery_no")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )
    n_new = (
        lines.groupBy(*PAIR)
        .agg(F.min("delivery_no").alias("delivery_no"))
        .groupBy("delivery_no")
        .agg(F.count(F.lit(1)).alias("n_new_pairs"))
    )
    out = base
    for part in (kept, skipped, n_lines, n_files, n_pairs, n_new):
        out = out.join(part, "delivery_no", "left")
    counts = ["n_members", "n_kept", "n_skipped", "n_lines", "n_files", "n_pairs", "n_new_pairs"]
    return out.select(
        "delivery_no",
        "archive",
        "received_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def resent_files(bom_files: DataFrame) -> DataFrame:
    """BOM file names held by two or more kept members: copies in other
    folders and files re-sent in later deliveries."""
    return (
        archive_members(bom_files)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_members"),
            F.min("delivery_no").alias("first_delivery"),
            F.max("delivery_no").alias("last_delivery"),
            F.count_distinct("delivery_no").alias("n_deliveries"),
        )
        .filter(F.col("n_members") >= 2)
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines repeated within one member: groups of two or more rows equal
    in component, material and description."""
    return (
        lines.groupBy("member_id", "source_file", *PAIR, "description")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_no").alias("first_row_no"))
        .filter(F.col("n_rows") >= 2)
        .select("member_id", "source_file", *PAIR, "description", "n_rows", "first_row_no")
    )


def key_cardinality_estimate(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct components, materials, pairs
    and files, within a relative error of about ``rsd``; mergeable across
    partitions, so one pass with no shuffle of the keys."""
    row = lines.agg(
        F.approx_count_distinct("component", rsd).alias("components"),
        F.approx_count_distinct("material", rsd).alias("materials"),
        F.approx_count_distinct(F.xxhash64(*PAIR), rsd).alias("pairs"),
        F.approx_count_distinct("source_file", rsd).alias("files"),
    )
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("estimate"))
                    for m in ("components", "materials", "pairs", "files")
                ]
            )
        ).alias("m")
    ).select("m.*")


def unmatched_watch_items(lines: DataFrame, watch_ids: DataFrame) -> DataFrame:
    """Watch-list ids equal to no component of any clean line."""
    components = lines.select(F.col("component").alias("item_id")).distinct()
    return watch_ids.join(components, "item_id", "left_anti")
