"""The history's pair metrics, kept up to date as archives land.

Landed files (``landed_files`` rows) are read as a stream. Each micro-batch
takes the archives that were not absorbed before, decodes them, and publishes
together, as one batch of the workspace: their lines, the record of absorbed
archives, and what the batch adds to the file counts, the line counts and
their histogram (:mod:`bomlens.operators.upkeep`). Archives absorbed earlier
are never opened again; :func:`history_metrics` and :func:`history_deciles`
add up the changes of all batches.

The order of arrival makes no difference. An archive offered again changes
nothing, and a damaged one is recorded with its reason and adds nothing. A job
that dies leaves the last published state; its micro-batch is then run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.operators import ingest
from bomlens.operators.metrics import PAIR
from bomlens.operators.prune import decile_keys, line_value_counts
from bomlens.operators.upkeep import (
    INCIDENCE,
    count_changes,
    first_incidences,
    histogram_changes,
    histogram_of_changes,
    metrics_of_changes,
)
from bomlens.plans.landing import decoded_archives
from bomlens.plans.store import Draft, Workspace, commits, read_state
from bomlens.sources.tables import LANDED_FILES_SCHEMA, table_path
from bomlens.staging import materialize, temporary_stages
from bomlens.streaming.deliveries import CHANGES_SCHEMA, INCIDENCES_SCHEMA, PAIR_SCHEMA

ARCHIVES_SCHEMA = T.StructType().add("file_id", "long").add("read_error", "string")
LANDINGS_SCHEMA = (
    T.StructType([*PAIR_SCHEMA.fields]).add("first_landed_at", "timestamp").add("last_landed_at", "timestamp")
)

LINE_COUNTS_SCHEMA = T.StructType().add("key_kind", "string").add("key_value", "string").add("n_lines", "long")
HISTOGRAM_SCHEMA = T.StructType().add("key_kind", "string").add("n_lines", "long").add("n_keys", "long")


def absorb_archives(landed: DataFrame, ws: Workspace, cfg: BomConfig = DEFAULT_CONFIG) -> None:
    """The body of one micro-batch: add the archives not absorbed yet."""
    spark = landed.sparkSession
    absorbed = read_state(spark, ws, "absorbed_archives", ARCHIVES_SCHEMA).select("file_id")
    batch_id = 1 + max((c.batch_id for c in commits(spark, ws).values()), default=-1)
    batch = F.lit(batch_id).alias("batch_id")
    with temporary_stages(spark):
        new = materialize(
            landed.where(F.col("role").isin("history", "inbox"))
            .join(absorbed, "file_id", "left_anti")
            .dropDuplicates(["file_id"])
        )
        if new.isEmpty():
            return
        bom_files, bom_lines, unreadable = decoded_archives(new)
        draft = Draft(spark, ws)
        draft.write("absorbed_archives", new.select("file_id", batch).join(unreadable, "file_id", "left"))
        lines = draft.write("archive_lines", ingest.clean_lines(bom_files, bom_lines, cfg).select("*", batch))
        earlier = read_state(spark, ws, "pair_files", INCIDENCES_SCHEMA)
        first = draft.write("pair_files", first_incidences(lines.select("batch_id", *INCIDENCE), earlier))
        draft.write("pair_changes", count_changes(first))
        counted = read_state(spark, ws, "line_counts", LINE_COUNTS_SCHEMA)
        added = draft.write("line_counts", line_value_counts(lines).select("*", batch))
        draft.write("line_histogram", histogram_changes(added, counted).select("*", batch))
        held = lines.select(F.col("member_id.file_id").alias("file_id"), *PAIR).distinct()
        landings = (
            held.join(new.select("file_id", "landed_at"), "file_id")
            .groupBy(*PAIR)
            .agg(F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
        )
        draft.write("pair_landings", landings.select("*", batch))
        draft.publish({f"archives-{batch_id}": batch_id})


def start_archive_stream(
    spark: SparkSession,
    landed_path: str,
    ws: Workspace,
    cfg: BomConfig = DEFAULT_CONFIG,
    available_now: bool = True,
) -> StreamingQuery:
    """Start absorbing the files that land under ``landed_path``. With
    ``available_now`` the query takes what is there and stops; started again on
    the same workspace it goes on where it was."""
    writer = (
        spark.readStream.schema(LANDED_FILES_SCHEMA)
        .parquet(landed_path)
        .writeStream.foreachBatch(lambda landed, _epoch: absorb_archives(landed, ws, cfg))
        .option("checkpointLocation", ws.path("archive_checkpoint"))
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def history_metrics(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The metrics of every pair over all absorbed archives, with the time its
    first and its last archive landed."""
    metrics = metrics_of_changes(read_state(spark, ws, "pair_changes", CHANGES_SCHEMA))
    landed = (
        read_state(spark, ws, "pair_landings", LANDINGS_SCHEMA)
        .groupBy(*PAIR)
        .agg(F.min("first_landed_at").alias("first_landed_at"), F.max("last_landed_at").alias("last_landed_at"))
    )
    return metrics.join(landed, PAIR)


def history_deciles(spark: SparkSession, ws: Workspace, quantile: float = 0.9) -> DataFrame:
    """The components, materials and files in the top decile by lines over all
    absorbed archives, with the cut of their kind."""
    counts = read_state(spark, ws, "line_counts", LINE_COUNTS_SCHEMA)
    totals = counts.groupBy("key_kind", "key_value").agg(F.sum("n_lines").alias("n_lines"))
    changes = read_state(spark, ws, "line_histogram", HISTOGRAM_SCHEMA)
    return decile_keys(totals, quantile, histogram_of_changes(changes))


def _streamed(spark: SparkSession, tables_dir: str) -> Workspace:
    """A fresh workspace that has absorbed a folder's landed files."""
    ws = Workspace.fresh(spark, "upkeep")
    # Streams read folders; with a pattern they also take a table in one file.
    landed = table_path(tables_dir, "landed_files").replace(".parquet", "*.parquet")
    start_archive_stream(spark, landed, ws).awaitTermination()
    return ws


def history_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history's pair metrics after streaming a folder's landed files."""
    return history_metrics(spark, _streamed(spark, tables_dir))


def decile_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys in the top decile by lines after streaming a folder's landed files."""
    return history_deciles(spark, _streamed(spark, tables_dir))
