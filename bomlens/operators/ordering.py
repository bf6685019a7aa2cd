"""Gapless ranks over a total order without a single-partition window.

Rows are range-partitioned on the order, numbered inside each range, and
shifted by the row counts of the ranges before them. Only the per-range
counts (one row per partition) are gathered and broadcast, so the rank
scales with the cluster instead of funnelling every row through one task.
The order must be total (unique keys) for the ranks to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.staging import materialize


def with_global_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row in ``order``."""
    # One stored copy feeds both branches below: planned twice, the range
    # partitioning samples twice and the ranges of the branches differ.
    ranged = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_range", "_pos", "_offset")
    )
