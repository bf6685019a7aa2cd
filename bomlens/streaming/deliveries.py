"""Streaming screening: each quarterly delivery once, in order.

Member rows (``bom_files`` rows) arrive as files in a folder; a Structured
Streaming query reads them with the table's declared schema and hands each
micro-batch to :func:`process_deliveries`. The sheet rows stay a static
table, joined once to the members of a micro-batch.

The deliveries of a micro-batch are worked on together, in two steps:

1. the clean lines of each delivery are published as its own history batch;
2. each delivery is screened against the ones before it: its incoming report
   is published together with what the delivery adds to the file counts
   (:mod:`bomlens.operators.upkeep`). The counts of earlier deliveries are read
   for that, their lines are not.

The stream's checkpoint hands every arrival file to exactly one committed
micro-batch, and each step is either published whole or done again: members
offered a second time change nothing. A delivery, or a part of it, may arrive
after later ones. Each screening names the state of the history it was made
from, so those that have become stale are found and made again, also after a
job died in between. The initial history (``delivery_no`` 0) gets no report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.operators import ingest
from bomlens.operators.classify import three_way_status, with_critical_flag
from bomlens.operators.metrics import PAIR
from bomlens.operators.upkeep import (
    INCIDENCE,
    count_changes,
    first_incidences,
    metrics_at_each_batch,
)
from bomlens.plans.store import (
    LINES_SCHEMA,
    Draft,
    Workspace,
    commits,
    read_history,
    read_state,
)
from bomlens.sources.tables import BOM_FILES_SCHEMA
from bomlens.staging import materialize, temporary_stages

PAIR_SCHEMA = T.StructType().add("component", "string").add("material", "string")
INCIDENCES_SCHEMA = T.StructType([*PAIR_SCHEMA.fields]).add("source_file", "string")
CHANGES_SCHEMA = (
    T.StructType([*PAIR_SCHEMA.fields])
    .add("pair_files", "long")
    .add("component_files", "long")
    .add("files", "long")
)
REPORT_SCHEMA = (
    T.StructType()
    .add("delivery_no", "integer")
    .add("component", "string")
    .add("material", "string")
    .add("is_new", "boolean")
    .add("file_occurrence", "long")
    .add("component_total", "long")
    .add("support", "double")
    .add("confidence", "double")
    .add("status", "string")
    .add("critical_flag", "string")
)


def delivery_key(delivery_no: int) -> str:
    return f"delivery-{delivery_no}"


def screening_key(delivery_no: int) -> str:
    return f"screening-{delivery_no}"


def screen_deliveries(
    spark: SparkSession,
    watch_ids: DataFrame,
    ws: Workspace,
    stale: dict[int, int],
    cfg: BomConfig = DEFAULT_CONFIG,
) -> None:
    """Screen the history batches that ``stale`` names, each against those
    before it. They are the last ones there are; the values are the commits
    that the result rests on."""
    first_no = min(stale)
    own = read_history(spark, ws).where(F.col("batch_id") >= first_no).select("batch_id", *INCIDENCE)
    earlier = read_state(spark, ws, "pair_files", INCIDENCES_SCHEMA, below=first_no)
    draft = Draft(spark, ws)
    first = draft.write("pair_files", first_incidences(own, earlier))
    changes = draft.write("pair_changes", count_changes(first))
    before = read_state(spark, ws, "pair_changes", CHANGES_SCHEMA, below=first_no)
    asked = own.where("batch_id > 0").select("batch_id", *PAIR).distinct()
    report = metrics_at_each_batch(before.unionByName(changes), asked)
    status = three_way_status(F.col("is_new"), F.col("support"), cfg.rarity_threshold)
    report = with_critical_flag(report, watch_ids, cfg).select(
        "*", status.alias("status"), F.col("batch_id").alias("delivery_no")
    )
    draft.write("delivery_reports", report.select("batch_id", *REPORT_SCHEMA.fieldNames()))
    draft.publish(
        {screening_key(d): d for d in stale}, {screening_key(d): commit for d, commit in stale.items()}
    )


def absorb_members(
    spark: SparkSession, ws: Workspace, members: DataFrame, bom_lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> None:
    """Make the clean lines of ``members`` part of the history, each delivery as
    its own batch. The sheet rows of members that the history has already are
    left alone; without new members none are read."""
    done = commits(spark, ws)
    if done:
        held = read_history(spark, ws)
        members = members.join(held.select("member_id").distinct(), "member_id", "left_anti")
    members = materialize(members)
    if members.isEmpty():
        return
    lines = ingest.clean_lines(members, bom_lines, cfg)
    draft = Draft(spark, ws)
    added = draft.write(
        "history", lines.select(F.col("delivery_no").alias("batch_id"), *LINES_SCHEMA.fieldNames())
    )
    # One row per delivery of the micro-batch: a handful of numbers.
    numbers = {r["batch_id"] for r in added.select("batch_id").distinct().collect()}
    begun = [d for d in numbers if delivery_key(d) in done]
    if begun:
        draft.write("history", held.where(F.col("batch_id").isin(begun)))
    if numbers:
        draft.publish({delivery_key(d): d for d in numbers})


def process_deliveries(
    members: DataFrame,
    bom_lines: DataFrame,
    watch_ids: DataFrame,
    ws: Workspace,
    cfg: BomConfig = DEFAULT_CONFIG,
    before_report: Callable[[int], None] | None = None,
) -> None:
    """The body of one micro-batch: every delivery it holds.

    The sheet rows of all its members are joined and normalised once.
    ``before_report`` is called with each delivery whose report is due, after
    its lines are in the history.
    """
    spark = members.sparkSession
    with temporary_stages(spark):
        absorb_members(spark, ws, members, bom_lines, cfg)
        done = commits(spark, ws)
        stale, newest = {}, 0
        for d in sorted(c.batch_id for key, c in done.items() if key == delivery_key(c.batch_id)):
            newest = max(newest, done[delivery_key(d)].commit_no)
            if screening_key(d) not in done or done[screening_key(d)].based_on != newest:
                stale[d] = newest
        for d in stale:
            if before_report is not None:
                before_report(d)
        if stale:
            screen_deliveries(spark, watch_ids, ws, stale, cfg)


def start_delivery_stream(
    spark: SparkSession,
    arrivals_dir: str,
    bom_lines: DataFrame,
    watch_ids: DataFrame,
    ws: Workspace,
    cfg: BomConfig = DEFAULT_CONFIG,
    before_report: Callable[[int], None] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the delivery stream over the member files in ``arrivals_dir``.

    The stream checkpoint lives in the workspace, so starting again with
    the same workspace resumes after the last committed micro-batch. With
    ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps watching the folder.
    """
    reader = spark.readStream.schema(BOM_FILES_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(arrivals_dir)
        .writeStream.foreachBatch(
            lambda batch, _epoch: process_deliveries(
                batch, bom_lines, watch_ids, ws, cfg, before_report
            )
        )
        .option("checkpointLocation", ws.path("stream_checkpoint"))
        .queryName(f"deliveries-{ws.root.rsplit('/', 1)[-1]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def delivery_reports(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The incoming report of every screened delivery."""
    return read_state(spark, ws, "delivery_reports", REPORT_SCHEMA).select(*REPORT_SCHEMA.fieldNames())


def history_batches(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Line count of each history batch."""
    return read_history(spark, ws).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_lines"))
