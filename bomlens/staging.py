"""Stage copies: intermediate results on the session's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Stage copies made inside the innermost ``temporary_stages`` block.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for lineage cuts."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or SparkContext.setCheckpointDir"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``: write it as a parquet table under the
    session's shared checkpoint folder (``spark.checkpoint.dir``) and read
    it back.

    Used where a plan reads the same intermediate result several times, and
    between the stages of multi-stage jobs: the expensive subplan (a scan,
    join and shuffle of the raw rows) runs once, a lost executor costs one
    stage instead of the whole chain, and because the copy is parquet every
    later reader still gets column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/bomlens-stages/{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    # The schema is known; reading with it skips inferring it from footers.
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the stage copies made inside the block when it ends. For jobs
    whose results are written elsewhere: a DataFrame that still reads a stage
    copy must not leave the block."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            fs.delete(hpath, True)
