"""Metrics kept up to date against a fresh count over the same archives."""

from __future__ import annotations

import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bomlens.operators.metrics import PAIR, pair_metrics
from bomlens.plans import store
from bomlens.plans.landing import ingest_landed
from bomlens.plans.store import Workspace
from bomlens.sources.tables import read_table
from bomlens.operators.prune import decile_keys, line_value_counts
from bomlens.streaming.archives import history_deciles, history_metrics, start_archive_stream


def counted_afresh(spark, landed):
    """The same result from the lines of all archives at once."""
    lines = ingest_landed(landed, Workspace.fresh(spark, "test-afresh"))
    times = lines.join(landed.select("file_id", "landed_at"), "file_id").groupBy(*PAIR)
    times = times.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    metrics = {tuple(r) for r in pair_metrics(lines).join(times, PAIR).collect()}
    return metrics, {tuple(r) for r in decile_keys(line_value_counts(lines)).collect()}


def kept(spark, ws):
    metrics, deciles = history_metrics(spark, ws), history_deciles(spark, ws)
    return {tuple(r) for r in metrics.collect()}, {tuple(r) for r in deciles.collect()}


def test_added_archives_equal_a_fresh_count(spark, data_root, monkeypatch):
    """Archives arrive against their order, some twice; a job dies on the way."""
    ws = Workspace.fresh(spark, "test-upkeep")
    landed = read_table(spark, os.path.join(data_root, "sf0.001"), "landed_files")
    ids = sorted(r["file_id"] for r in landed.select("file_id").collect())
    part = lambda wanted: landed.where(F.col("file_id").isin(wanted))
    folder = ws.path("landed")

    def arrive(wanted):
        part(wanted).unionAll(part(wanted[:1])).coalesce(1).write.mode("append").parquet(folder)
        start_archive_stream(spark, folder, ws).awaitTermination()
        return kept(spark, ws)

    late, early = ids[len(ids) // 2 :], ids[: len(ids) // 2]
    assert arrive(late) == counted_afresh(spark, part(late))
    log, calls = store.commits, []

    def dying(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("killed before the log entry")
        return log(*args)

    with monkeypatch.context() as m:
        m.setattr(store, "commits", dying)
        try:
            arrive(early)
        except StreamingQueryException:
            pass
    assert kept(spark, ws) == counted_afresh(spark, part(late))
    assert arrive(ids[:2] + ids[-2:]) == counted_afresh(spark, landed)
