"""Plans that follow the size of their input.

A side table is broadcast to every task only when a bounded count proves
it small; otherwise the join is left to Spark's planner, and adaptive
execution still converts it at run time if the shuffled side turns out
small, or splits skewed partitions if it does not.

The number of shuffle partitions is a fixed setting of the session, so the
rows of one task would grow with the input; it is raised for large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Rows of the largest table for each shuffle partition, at most.
ROWS_PER_PARTITION = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    large table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def enough_partitions(df: DataFrame) -> None:
    """Let the session shuffle into a partition for every ``ROWS_PER_PARTITION``
    rows of ``df``, so that what one task reads and holds does not grow with
    the table. A higher setting stays; adaptive execution merges partitions
    that turn out small.

    The rows of a stored table are counted from its metadata.
    """
    conf = df.sparkSession.conf
    wanted = -(-df.count() // ROWS_PER_PARTITION)
    if wanted > int(conf.get(SHUFFLE_PARTITIONS)):
        conf.set(SHUFFLE_PARTITIONS, wanted)
