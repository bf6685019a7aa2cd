"""Labels: critical components, new pairs and rarity status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.operators.ingest import HISTORICAL, INCOMING
from bomlens.operators.metrics import PAIR, pair_summary
from bomlens.operators.sizing import broadcast_if_small

CRITICAL = "Critical"
SAFE = "Safe"
NEW = "New"
RARE = "Rare"
NOT_RARE = "Not Rare"


def with_critical_flag(
    df: DataFrame, watch_ids: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``critical_flag``: Critical when ``component`` equals a watch-list
    id exactly, else Safe. The list is broadcast when its size allows."""
    ids = broadcast_if_small(
        watch_ids.select(F.col("item_id").alias("_watch_id")).distinct(), cfg.broadcast_max_rows
    )
    return (
        df.join(ids, df["component"] == ids["_watch_id"], "left")
        .withColumn(
            "critical_flag",
            F.when(F.col("_watch_id").isNotNull(), F.lit(CRITICAL)).otherwise(F.lit(SAFE)),
        )
        .drop("_watch_id")
    )


def critical_flags(
    lines: DataFrame, watch_ids: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per distinct component with its critical flag."""
    return with_critical_flag(lines.select("component").distinct(), watch_ids, cfg)


def two_way_status(support: Column, threshold: float) -> Column:
    """Rare when the rounded support is below the threshold, else Not Rare."""
    return F.when(support < F.lit(threshold), F.lit(RARE)).otherwise(F.lit(NOT_RARE))


def three_way_status(is_new: Column, support: Column, threshold: float) -> Column:
    """New outranks Rare; otherwise the two-way status."""
    return F.when(is_new, F.lit(NEW)).otherwise(two_way_status(support, threshold))


def newness_marks(lines: DataFrame) -> DataFrame:
    """Each incoming pair, new when no history line holds it."""
    return (
        pair_summary(lines)
        .filter("in_incoming")
        .select(*PAIR, (~F.col("in_history")).alias("is_new"))
    )


def novel_line_rows(lines: DataFrame) -> DataFrame:
    """Incoming lines, all columns kept, whose pair no history line holds."""
    history_pairs = lines.filter(F.col("source_type") == HISTORICAL).select(*PAIR).distinct()
    return lines.filter(F.col("source_type") == INCOMING).join(history_pairs, PAIR, "left_anti")


def novel_lines(lines: DataFrame) -> DataFrame:
    """Incoming lines whose pair no history line holds; repeats stay."""
    return novel_line_rows(lines).select(
        "member_id", "row_no", "source_file", *PAIR, "description"
    )
