"""The stateful jobs: re-runs, consumption, batch commits and export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bomlens.plans import jobs, store
from bomlens.plans.common import BomTables
from bomlens.plans.jobs_sql import ABSORB_FILES_SQL, ABSORB_NOVEL_PAIRS_SQL, EXPORTED_REPORTS_SQL
from bomlens.plans.store import (
    Workspace,
    commits,
    known_lines,
    path_exists,
    publish,
    read_history,
    read_report,
)
from bomlens.staging import materialize, temporary_stages
from tests.oracle import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_screen_twice_gives_same_reports_and_adds_nothing(spark, folder):
    t = BomTables.load(spark, folder)
    ws = Workspace.fresh(spark, "test-screen")
    first = _rows(jobs.screen(spark, t, ws))
    history = read_history(spark, ws).select(*jobs.HISTORY_COLUMNS)
    assert_same_rows(history, ABSORB_NOVEL_PAIRS_SQL, folder)
    before = _rows(history)
    assert _rows(jobs.screen(spark, t, ws)) == first
    assert _rows(read_history(spark, ws).select(*jobs.HISTORY_COLUMNS)) == before
    for name in ("historical_report", "incoming_report", "pair_metrics", "total_count_report"):
        assert read_report(spark, ws, name).count() > 0


def test_catalog_consumes_the_inbox(spark, folder):
    t = BomTables.load(spark, folder)
    ws = Workspace.fresh(spark, "test-catalog")
    catalog = jobs.catalog(spark, t, ws)
    assert catalog.filter(F.col("status") == "New").count() > 0
    history = read_history(spark, ws).select(*jobs.HISTORY_COLUMNS)
    assert_same_rows(history, ABSORB_FILES_SQL, folder)
    n_history = history.count()
    again = jobs.catalog(spark, t, ws)
    assert again.filter(F.col("status") == "New").count() == 0
    assert read_history(spark, ws).count() == n_history
    stats = {r["measure"]: r["n"] for r in read_report(spark, ws, "run_statistics").collect()}
    assert len(stats) == 11 and stats["clean_lines"] == n_history


def test_unpublished_batch_is_invisible_and_redone(spark, monkeypatch):
    ws = Workspace.fresh(spark, "test-batches")
    # The lines below are made up for the test.
    line = (1, 1, 0, 1, "Historical", "a.xlsx", "KM1", "M1", "")
    late = (2, 1, 1, 2, "To_be_Added", "b.xlsx", "KM2", "M2", "")
    rows = lambda *lines: {"history": spark.createDataFrame(lines, store.LINES_SCHEMA)}
    publish(spark, ws, "history", 0, rows(line))
    # A job that dies after writing its lines, before they are logged.
    with monkeypatch.context() as m:
        m.setattr(store, "commits", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(spark, ws, "delivery", 1, rows(late, late))
    assert known_lines(spark, ws).count() == 1
    publish(spark, ws, "delivery", 1, rows(late))
    assert known_lines(spark, ws).count() == 2
    assert known_lines(spark, ws, below=1).count() == 1
    assert read_history(spark, ws).filter("batch_id = 0").count() == 1


def test_readers_keep_a_replaced_batch(spark):
    ws = Workspace.fresh(spark, "test-readers")
    # The lines below are made up for the test.
    line = (1, 1, 0, 1, "Historical", "a.xlsx", "KM1", "M1", "")
    rows = lambda *lines: {"history": spark.createDataFrame(lines, store.LINES_SCHEMA)}
    publish(spark, ws, "delivery", 1, rows(line))
    reader = read_history(spark, ws)
    publish(spark, ws, "delivery", 1, rows(line, line))
    assert (reader.count(), read_history(spark, ws).count()) == (1, 2)
    publish(spark, ws, "delivery", 1, rows())
    assert read_history(spark, ws).isEmpty() and reader.count() == 1


def test_known_members_are_not_read_again(spark, folder):
    """In the second run the rows of known members are made unusable."""
    t = BomTables.load(spark, folder)
    ws = Workspace.fresh(spark, "test-ledger")
    early = t.bom_files.filter("delivery_no < 7")
    jobs.ingest_archive(spark, BomTables(early, t.bom_lines, t.watch_items), ws)
    known = early.select("member_id")
    others = t.bom_lines.join(known, "member_id", "left_anti")
    lines = jobs.ingest_archive(spark, BomTables(t.bom_files, others, t.watch_items), ws)
    assert _rows(lines) == _rows(t.clean_lines())
    n_commits = len(commits(spark, ws))
    again = jobs.ingest_archive(spark, BomTables(t.bom_files, others.limit(0), t.watch_items), ws)
    assert again.count() == lines.count() and len(commits(spark, ws)) == n_commits


def test_a_job_deletes_its_stage_copies(spark, folder, tmp_path):
    mine = tmp_path / "mine"
    with temporary_stages(spark):
        kept = materialize(spark.range(3))
        kept.write.parquet(str(mine))
        (path,) = {f.rsplit("/", 1)[0] for f in kept.inputFiles()}
        assert path_exists(spark, path)
    assert not path_exists(spark, path)
    assert spark.read.parquet(str(mine)).count() == 3


def test_export_replaces_the_previous_run(spark, folder):
    t = BomTables.load(spark, folder)
    ws = Workspace.fresh(spark, "test-export")
    first = {r["report"]: r["n_rows"] for r in jobs.export_reports(spark, t, ws).collect()}
    second = {r["report"]: r["n_rows"] for r in jobs.export_reports(spark, t, ws).collect()}
    assert first == second and set(first) == set(EXPORTED_REPORTS_SQL)
    for name, sql in EXPORTED_REPORTS_SQL.items():
        assert assert_same_rows(read_report(spark, ws, name), sql, folder) == second[name]


def test_each_screened_inbox_keeps_its_own_batch(spark, folder):
    t = BomTables.load(spark, folder)
    ws = Workspace.fresh(spark, "test-inboxes")

    def inbox(*deliveries):
        wanted = F.col("delivery_no").isin(0, *deliveries)
        return BomTables(t.bom_files.filter(wanted), t.bom_lines, t.watch_items)

    def batches():
        return {b: _rows(read_history(spark, ws).filter(F.col("batch_id") == b)) for b in (0, 1, 2)}

    jobs.screen(spark, inbox(1), ws)
    first = batches()
    jobs.screen(spark, inbox(*range(2, 13)), ws)
    both = batches()
    assert both[0] == first[0] and both[1] == first[1] and first[1] and both[2]
    jobs.screen(spark, inbox(*range(2, 13)), ws)
    assert batches() == both
