"""Pair metrics kept up to date by adding deliveries.

File counts are counts of distinct things, so a delivery cannot simply be
added to them: a file name may come again. What can be added is what a
delivery brings *first*: its (component, material, source_file) incidences
that no earlier delivery had, each marked if it is also the first of its file
for the component, and the first of its file at all. Summed over deliveries,
the incidences give the files of a pair, the first mark those of a component,
the second all files.

Earlier incidences matter only for the file names that a delivery repeats, and
the sums need one row per pair and delivery, so no line is ever read again.
Deliveries are told apart by ``batch_id``, which grows; several can be added
at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.operators.metrics import PAIR, with_rates

INCIDENCE = [*PAIR, "source_file"]


def first_incidences(own: DataFrame, earlier: DataFrame) -> DataFrame:
    """The incidences of ``own`` that ``earlier`` lacks, under the batch that
    has them first, with the marks ``first_of_component`` and ``first_of_file``.

    Both sides have batch_id, component, material and source_file; the batches
    of ``earlier`` lie before those of ``own``. Repeats change nothing.
    """
    own = own.select("batch_id", *INCIDENCE)
    names = own.select("source_file").distinct()
    again = earlier.select("batch_id", *INCIDENCE).join(names, "source_file", "left_semi")
    # One file's incidences are at most its lines, so windows over a file are small.
    every = (
        own.withColumn("known", F.lit(False))
        .unionByName(again.withColumn("known", F.lit(True)))
        .groupBy(*INCIDENCE)
        .agg(F.min("batch_id").alias("batch_id"), F.bool_or("known").alias("known"))
    )

    def leads(*group: str) -> Column:
        return F.row_number().over(Window.partitionBy("source_file", *group).orderBy("batch_id", *PAIR)) == 1

    marked = every.withColumn("first_of_file", leads()).withColumn("first_of_component", leads("component"))
    return marked.where(~F.col("known")).drop("known")


def count_changes(first: DataFrame) -> DataFrame:
    """What ``first_incidences`` adds to the counts, per batch and pair."""
    return first.groupBy("batch_id", *PAIR).agg(
        F.count(F.lit(1)).alias("pair_files"),
        F.count_if("first_of_component").alias("component_files"),
        F.count_if("first_of_file").alias("files"),
    )


def metrics_of_changes(changes: DataFrame) -> DataFrame:
    """The pair metrics after all deliveries, from the changes of each."""
    n_files = changes.agg(F.coalesce(F.sum("files"), F.lit(0)).alias("n_files"))
    totals = changes.groupBy("component").agg(F.sum("component_files").alias("component_total"))
    counts = changes.groupBy(*PAIR).agg(F.sum("pair_files").alias("file_occurrence"))
    return with_rates(counts.join(totals, "component").crossJoin(F.broadcast(n_files)))


def _up_to(changes: DataFrame, column: str, keys: list[str], asked: DataFrame) -> DataFrame:
    """The sum of ``column`` over all batches up to each one that ``asked``
    has for the keys, and the first batch with a change (``since``)."""
    none = asked.select("batch_id", *keys).distinct().select("*", F.lit(0).alias(column), F.lit(True).alias("asked"))
    steps = (
        changes.select("batch_id", *keys, column, F.lit(False).alias("asked"))
        .unionByName(none)
        .groupBy("batch_id", *keys)
        .agg(F.sum(column).alias(column), F.bool_or("asked").alias("asked"))
    )
    so_far = Window.partitionBy(*keys).orderBy("batch_id")
    changed = F.when(F.col(column) > 0, F.col("batch_id"))
    return (
        steps.select("batch_id", *keys, "asked", F.sum(column).over(so_far).alias(column), F.min(changed).over(so_far).alias("since"))
        .where("asked")
        .drop("asked")
    )


def metrics_at_each_batch(changes: DataFrame, asked: DataFrame) -> DataFrame:
    """The metrics of each (batch_id, component, material) in ``asked`` as they
    were once that batch was added; ``is_new`` if no earlier batch had the pair."""
    pairs = _up_to(changes, "pair_files", PAIR, asked).withColumnRenamed("pair_files", "file_occurrence")
    totals = _up_to(changes, "component_files", ["component"], asked).drop("since")
    files = _up_to(changes, "files", [], asked).drop("since").withColumnRenamed("files", "n_files")
    counts = pairs.join(
        totals.withColumnRenamed("component_files", "component_total"), ["batch_id", "component"]
    ).join(F.broadcast(files), "batch_id")
    is_new = (F.col("since") == F.col("batch_id")).alias("is_new")
    return with_rates(counts, "batch_id", is_new)


def histogram_changes(added: DataFrame, earlier: DataFrame) -> DataFrame:
    """What new lines change in the histogram of line counts.

    ``added`` has the lines that a delivery adds to each (key_kind,
    key_value), ``earlier`` the same for all deliveries before it. A key leaves
    the count it had and joins the one it has now. Keys that the delivery does
    not name stay where they are, and only counts are read, never lines.
    """
    key = ["key_kind", "key_value"]
    before = earlier.join(added.select(*key), key, "left_semi").groupBy(*key).agg(F.sum("n_lines").alias("had"))
    moved = added.join(before, key, "left").select(
        "key_kind",
        F.inline(
            F.array(
                F.struct(F.col("had").alias("n_lines"), F.lit(-1).alias("n_keys")),
                F.struct((F.coalesce("had", F.lit(0)) + F.col("n_lines")).alias("n_lines"), F.lit(1).alias("n_keys")),
            )
        ),
    )
    return histogram_of_changes(moved.where("n_lines is not null"))


def histogram_of_changes(changes: DataFrame) -> DataFrame:
    """The sum of histogram changes: over all deliveries, the histogram itself."""
    sums = changes.groupBy("key_kind", "n_lines").agg(F.sum("n_keys").alias("n_keys"))
    return sums.where("n_keys != 0")
