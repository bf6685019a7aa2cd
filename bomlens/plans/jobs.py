"""The whole jobs: ingest, screening, catalog, rules and report export.

Each job keeps its state in a :class:`~bomlens.plans.store.Workspace` on
shared storage. The ingest lands the lines of each archive member once and
records the member; later runs leave the sheet rows of recorded members
unread, and every later step reads the landed, normalised lines. A job writes
its reports first and publishes its history batch last, so a job that dies at
any step can simply be run again:

* the screening job screens one delivery against the history batches below
  its own and adds only the lines of pairs the history lacked; re-running it
  replaces its batch by the same lines;
* the catalog job screens the inbox members that no batch has absorbed and
  appends all their lines as a new batch; a second run with no new delivery
  finds nothing pending.

Stage copies that a job makes on the way are deleted when it ends.

The query functions at the bottom take ``(spark, tables_dir)`` and run a
job in a fresh workspace under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.operators import classify, ingest, mining, prune, reports
from bomlens.operators.ingest import HISTORICAL, INCOMING
from bomlens.operators.metrics import metrics_of_incidences, pair_files, pair_summary
from bomlens.operators.reports import PairFacts
from bomlens.plans import mining as mining_plans
from bomlens.plans.common import BomTables, materialize
from bomlens.plans.store import (
    LINES_SCHEMA,
    MEMBERS_SCHEMA,
    Commit,
    Workspace,
    commits,
    known_lines,
    publish,
    read_history,
    read_report,
    read_state,
    report_counts,
    write_reports,
    write_table,
)
from bomlens.staging import temporary_stages

HISTORY_KEY = "history"
HISTORY_COLUMNS = [
    "member_id",
    "row_no",
    "source_file",
    "component",
    "material",
    "description",
    "batch_id",
]


# ---------------------------------------------------------------- ingest


def ingest_archive(
    spark: SparkSession, t: BomTables, ws: Workspace, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Land the lines of the archive members that this workspace has not
    ingested yet, with their skipped files and dropped lines, and record the
    members. Returns the lines of all members of ``t.bom_files``, whichever
    run landed them.

    The sheet rows of the new members are scanned and screened once; lines
    and quarantine are both derived from that one copy. A member's rows are
    taken as they were when it was ingested.
    """
    ingested = read_state(spark, ws, "members", MEMBERS_SCHEMA)
    new = t.bom_files.join(ingested, "member_id", "left_anti")
    first, last = new.agg(F.min("member_id"), F.max("member_id")).first()
    if first is not None:
        with temporary_stages(spark):
            # The range lets the scan skip what earlier runs have read.
            rows = t.bom_lines.where(F.col("member_id").between(first, last))
            screened = materialize(ingest.screened_rows(new, rows, "full", cfg))
            publish(
                spark,
                ws,
                f"ingest-{uuid.uuid4().hex}",
                0,
                {
                    "skipped_files": ingest.skipped_files(new, cfg),
                    "dropped_lines": ingest.quarantined_rows(screened),
                    "lines": ingest.normalised_lines(screened, "full"),
                    "members": new.select("member_id").distinct(),
                },
            )
    return landed_lines(spark, ws).join(t.bom_files.select("member_id"), "member_id", "left_semi")


def landed_lines(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The lines of every ingested member."""
    return read_state(spark, ws, "lines", LINES_SCHEMA).select(*LINES_SCHEMA.fieldNames())


def seed_history(spark: SparkSession, lines: DataFrame, ws: Workspace) -> None:
    """Publish the initial history archive as batch 0, once."""
    if HISTORY_KEY not in commits(spark, ws):
        history = lines.filter(F.col("source_type") == HISTORICAL)
        publish(spark, ws, HISTORY_KEY, 0, {"history": history})


def _facts(lines: DataFrame) -> PairFacts:
    """Pair tables of stored ``lines``, each materialized once for all reports."""
    incidences = materialize(pair_files(lines))
    metrics = materialize(metrics_of_incidences(incidences))
    return PairFacts(lines, metrics, materialize(pair_summary(lines)), incidences)


def _batch_of(key: str, done: dict[str, Commit]) -> int:
    """The batch that ``key`` has, or the next free one."""
    return done[key].batch_id if key in done else 1 + max((c.batch_id for c in done.values()), default=-1)


# ------------------------------------------------------------- screening


def inbox_key(bom_files: DataFrame) -> str:
    """Names an inbox by its archives, whatever their order."""
    names = F.array_join(F.sort_array(F.collect_set("archive")), "\n")
    return "inbox-" + bom_files.filter("role = 'inbox'").agg(F.sha2(names, 256)).first()[0]


def screen(
    spark: SparkSession,
    t: BomTables,
    ws: Workspace,
    cfg: BomConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The screening job. The inbox archives are one delivery, known by the
    names of its archives; it is screened against the history as it stood
    before the delivery, the five screening reports are written, then the
    lines of its new pairs become the delivery's history batch. Screening the
    same inbox again replaces its own batch, another inbox gets a new one.
    Returns the merged report as written."""
    lines = ingest_archive(spark, t, ws, cfg)
    seed_history(spark, lines, ws)
    delivery_key = inbox_key(t.bom_files)
    batch = _batch_of(delivery_key, commits(spark, ws))
    incoming = lines.filter(F.col("source_type") == INCOMING)
    watch_ids = t.watch_list()
    with temporary_stages(spark):
        facts = _facts(known_lines(spark, ws, below=batch).unionByName(incoming))
        write_reports(
            {
                "historical_report": reports.historical_report(facts, watch_ids, cfg),
                "incoming_report": reports.incoming_report(facts, watch_ids, cfg),
                "merged_report": reports.merged_report(facts, watch_ids, cfg),
                "pair_metrics": facts.metrics,
                "total_count_report": reports.total_count_report(facts, watch_ids, cfg),
            },
            ws,
        )
        publish(spark, ws, delivery_key, batch, {"history": classify.novel_line_rows(facts.lines)})
    return read_report(spark, ws, "merged_report")


# --------------------------------------------------------------- catalog


def catalog_statistics(
    spark: SparkSession, chain: dict[str, DataFrame], watch_ids: DataFrame, rules: DataFrame
) -> DataFrame:
    """The eleven run statistics of a catalog run, one row per measure."""
    keys = chain["decile_keys"].groupBy("key_kind").agg(F.count(F.lit(1)).alias("n"))
    key_counts = {r["key_kind"]: r["n"] for r in keys.collect()}
    mined = chain["frequent_item_lines"]
    counts = [
        ("clean_lines", chain["lines"].count()),
        ("watch_ids", watch_ids.count()),
        ("pairs", chain["lines"].select("component", "material").distinct().count()),
        ("top_components", key_counts.get("component", 0)),
        ("top_materials", key_counts.get("material", 0)),
        ("top_files", key_counts.get("source_file", 0)),
        ("pruned_lines", chain["top_decile_lines"].count()),
        ("selected_files", chain["top_files"].count()),
        ("frequent_items", mined.select("component", "material", "status").distinct().count()),
        ("mined_lines", mined.count()),
        ("rules", rules.count()),
    ]
    return spark.createDataFrame(counts, "measure string, n bigint")


def catalog(
    spark: SparkSession, t: BomTables, ws: Workspace, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The catalog job. Pending inbox lines (of members that no batch has
    absorbed) are catalogued against the history; the catalog, new pairs,
    summary, merged lines, status rules and run statistics are written; then
    every pending line becomes part of the history, as a new batch, and its
    members count as absorbed. Returns the catalog as written."""
    lines = ingest_archive(spark, t, ws, cfg)
    seed_history(spark, lines, ws)
    absorbed = read_state(spark, ws, "absorbed", MEMBERS_SCHEMA).select("member_id")
    incoming = lines.filter(F.col("source_type") == INCOMING)
    watch_ids = t.watch_list()
    with temporary_stages(spark):
        pending = materialize(incoming.join(absorbed, "member_id", "left_anti"))
        facts = _facts(known_lines(spark, ws).unionByName(pending))
        chain = mining_plans.pruning_chain(
            facts.lines, cfg, prune.pair_status_from(facts.summary, facts.metrics, cfg)
        )
        rules = materialize(mining_plans.catalog_rules(chain["frequent_item_lines"], cfg))
        pair_catalog = materialize(reports.pair_catalog(facts, watch_ids, cfg))
        write_reports(
            {
                "pair_catalog": pair_catalog,
                "new_pairs": reports.new_pairs(pair_catalog),
                "priority_summary": reports.priority_summary(facts.metrics),
                "merged_lines": reports.merged_lines(facts.lines),
                "status_rules": rules,
                "run_statistics": catalog_statistics(spark, chain, watch_ids, rules),
            },
            ws,
        )
        if not pending.isEmpty():
            batch = _batch_of("", commits(spark, ws))
            members = pending.select("member_id").distinct()
            publish(spark, ws, f"catalog-{batch}", batch, {"history": pending, "absorbed": members})
    return read_report(spark, ws, "pair_catalog")


# ----------------------------------------------------------------- rules


def rules(
    spark: SparkSession, t: BomTables, ws: Workspace, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The rules job: one-to-one rules over the first members of the
    history archive, written as the rules report."""
    write_table(mining_plans.rules_report(t, cfg), ws.report_path("rules"))
    return read_report(spark, ws, "rules")


# ---------------------------------------------------------------- export


def export_reports(
    spark: SparkSession, t: BomTables, ws: Workspace, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write every report of the screening, catalog and rules jobs over
    the folder's clean lines, one folder each, replacing the previous
    export; return the row count of each as written. The sheet rows are
    screened once for the reports and the rules."""
    landed = materialize(ingest.lines_of_both_modes(t.bom_files, t.bom_lines, cfg))
    facts = _facts(landed.filter("in_full").drop("in_full"))
    watch_ids = t.watch_list()
    chain = mining_plans.pruning_chain(
        facts.lines, cfg, prune.pair_status_from(facts.summary, facts.metrics, cfg)
    )
    lean_history = landed.filter(F.col("source_type") == HISTORICAL)
    rule_rows = mining.pair_rules(lean_history, cfg.rules_min_support, cfg.rules_min_confidence)
    pair_catalog = materialize(reports.pair_catalog(facts, watch_ids, cfg))
    exported = {
        "historical_report": reports.historical_report(facts, watch_ids, cfg),
        "incoming_report": reports.incoming_report(facts, watch_ids, cfg),
        "merged_report": reports.merged_report(facts, watch_ids, cfg),
        "pair_metrics": facts.metrics,
        "total_count_report": reports.total_count_report(facts, watch_ids, cfg),
        "pair_catalog": pair_catalog,
        "new_pairs": reports.new_pairs(pair_catalog),
        "priority_summary": reports.priority_summary(facts.metrics),
        "merged_lines": reports.merged_lines(facts.lines),
        "status_rules": mining_plans.catalog_rules(chain["frequent_item_lines"], cfg),
        "historical_rules": mining.decode_rules(rule_rows),
    }
    write_reports(exported, ws)
    return report_counts(spark, list(exported), ws)


# --------------------------------------------------------- query entries


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the normalised lines of a folder's archives."""
    return ingest_archive(spark, BomTables.load(spark, tables_dir), Workspace.fresh(spark, "ingest"))


def screen_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen the inbox against the history; the merged report."""
    return screen(spark, BomTables.load(spark, tables_dir), Workspace.fresh(spark, "screen"))


def absorb_novel_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after one screening run."""
    ws = Workspace.fresh(spark, "screen")
    screen(spark, BomTables.load(spark, tables_dir), ws)
    return read_history(spark, ws).select(*HISTORY_COLUMNS)


def catalog_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog the inbox with the history; the pair catalog."""
    return catalog(spark, BomTables.load(spark, tables_dir), Workspace.fresh(spark, "catalog"))


def absorb_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after one catalog run."""
    ws = Workspace.fresh(spark, "catalog")
    catalog(spark, BomTables.load(spark, tables_dir), ws)
    return read_history(spark, ws).select(*HISTORY_COLUMNS)


def run_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage counts of a catalog run over the folder's clean lines."""
    t = BomTables.load(spark, tables_dir)
    chain = mining_plans.catalog_slice(t)
    rules_df = materialize(mining_plans.catalog_rules(chain["frequent_item_lines"]))
    return catalog_statistics(spark, chain, t.watch_list(), rules_df)


def rules_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules over the first five history members, as written."""
    return rules(spark, BomTables.load(spark, tables_dir), Workspace.fresh(spark, "rules"))


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every report of a folder; one row per report."""
    return export_reports(spark, BomTables.load(spark, tables_dir), Workspace.fresh(spark, "export"))

