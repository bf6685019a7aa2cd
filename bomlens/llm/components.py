"""Connected components of a link table, as repeated joins and minima."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.staging import materialize

#: Links that a task joins at a time before the first round.
LINKS_AT_A_TIME = 500_000


def least_label(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first row it reaches over the links a-b."""
    labels = np.arange(n)
    while True:
        least = np.minimum(labels[a], labels[b])
        after = labels.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if np.array_equal(after, labels):
            return labels
        labels = after


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task as stars: each node with the smallest that it reaches
    over them. They connect the same nodes, in fewer steps."""
    held, n = [], 0

    def stars() -> pa.RecordBatch:
        links = pa.Table.from_batches(held)
        ends = np.concatenate([links.column(c).to_numpy() for c in ("a", "b")])
        nodes, at = np.unique(ends, return_inverse=True)
        labels = least_label(at[: len(links)], at[len(links) :], len(nodes))
        moved = np.flatnonzero(labels != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[labels[moved]])], ["a", "b"])

    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= LINKS_AT_A_TIME:
            yield stars()
            held, n = [], 0
    if n:
        yield stars()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): ``component`` is
    the smallest node it can reach, itself included.

    Links are first joined within each task. Then two star operations
    alternate: every node hands its larger neighbours, then its smaller ones,
    to the smallest neighbour, until no node has more than one link up. Each
    step is a grouped minimum and a join on the node, so no task ever holds a
    component, and links are never gathered on the driver. Links with a null
    end are ignored.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    stars = materialize(links.mapInArrow(_joined, "a long, b long").distinct())
    while True:
        # Done when each node points to one other, which points nowhere.
        ends = stars.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.unionAll(stars.select("b", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 or (up = 1 and down = 1)").isEmpty():
            break
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a")
            .where("b != m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(least)
            .distinct()
        )
        stars = materialize(small)
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
