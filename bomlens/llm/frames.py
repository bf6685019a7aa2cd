"""Small helpers for tables of whole texts with columns not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.staging import materialize


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` plus the column ``name``, a number that no two rows share.

    That is ``doc_id`` where it is never null and never repeated. Otherwise all
    rows are stored with a number of their own, so that joins on it lose no row
    without an id and multiply none that repeats.
    """
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    if ids.where("doc_id is null or n > 1").isEmpty():
        return docs.withColumn(name, F.col("doc_id").cast("long"))
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()))


#: Numbers of 64 bits that mark wanted ids; bounds what is broadcast.
MARKS = 1 << 19


def near_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is one of ``wanted``, and few others.

    For use before a join on ``doc_id`` that keeps a part of the documents: their
    whole texts would all be shuffled for it. Here they are filtered where they
    are read, by a bit for each hashed id, whatever the number of ids. No wanted
    row is lost; the join itself drops the others.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * MARKS))
    number, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    marks = (
        wanted.select(number.alias("number"), bit.alias("bit"))
        .groupBy("number")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )
    number_of, bits = free_name(docs, "number"), free_name(docs, "bits")
    marks = marks.select(F.col("number").alias(number_of), F.col("bits").alias(bits))
    return (
        docs.withColumn(number_of, number)
        .join(F.broadcast(marks), number_of)
        .where(F.getbit(bits, bit) == 1)
        .select(*[docs[c] for c in docs.columns])
    )


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``TEXTS_PER_BATCH`` rows at a time to
    Python. Its default suits narrow rows; as many whole texts fill hundreds
    of megabytes on either side. A lower setting stays."""
    now = int(spark.conf.get(BATCH_ROWS))
    if now <= 0 or now > TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, TEXTS_PER_BATCH)
