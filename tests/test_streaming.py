"""The delivery stream on small tables built here, against brute force.

The member and sheet rows are made up for the test. They include a file
re-sent in a later delivery, a workbook that cannot be read, a row with a
missing material, a landing copy of a row and a delivery with a new pair.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bomlens.operators import ingest
from bomlens.plans import store
from bomlens.plans.store import Workspace
from bomlens.sources.tables import BOM_FILES_SCHEMA, BOM_LINES_SCHEMA
from bomlens.streaming.deliveries import (
    delivery_reports,
    history_batches,
    process_deliveries,
    start_delivery_stream,
)

HEADER = ["Pos", "Component", "kmfg material", "Description / TITLE"]
T0 = dt.datetime(2024, 1, 1)


def _member(member_id, delivery, path, header=HEADER, error=None):
    role = "history" if delivery == 0 else "inbox"
    archive = "history.zip" if delivery == 0 else f"inbox_{delivery}.zip"
    return (member_id, archive, role, delivery, T0 + dt.timedelta(days=90 * delivery),
            member_id, path, None, 100, header, error)


MEMBERS = [
    _member(1, 0, "h/a.xlsx"),
    _member(2, 0, "h/b.xlsx"),
    _member(3, 1, "i1/c.xlsx"),
    _member(4, 1, "i1/bad.xlsx", header=None, error="not a zip file"),
    _member(5, 2, "i2/a.xlsx"),  # a.xlsx re-sent
    _member(6, 2, "i2/d.xlsx"),
    _member(7, 3, "i3/e.xlsx"),
]
LINES = [
    (1, 1, ["1", "KM1", "M1", "bolt"]),
    (1, 2, ["2", "KM2", "M2", "nut"]),
    (2, 1, ["1", "km1/a", " m1 ", "bolt"]),
    (2, 2, ["2", "KM3", "N/A", "washer"]),  # missing material: dropped
    (3, 1, ["1", "KM1", "M9", "bolt"]),  # a new pair in delivery 1
    (3, 1, ["1", "KM1", "M9", "bolt"]),  # landing copy
    (3, 2, ["2", "KM2", "M2", "nut"]),
    (5, 1, ["1", "KM1", "M1", "bolt"]),
    (5, 2, ["2", "KM2", "M2", "nut"]),
    (6, 1, ["1", "KM4", "M4", "pin"]),
    (7, 1, ["1", "KM1", "M9", "bolt"]),
]


def _clean():
    """(delivery, file, component, material) of every kept line, once."""
    files = {m[0]: (m[3], m[6].rsplit("/", 1)[-1], m[10]) for m in MEMBERS}
    out = []
    for member_id, _row, cells in dict(((m, r), (m, r, c)) for m, r, c in LINES).values():
        d, name, error = files[member_id]
        comp, mat = cells[1], cells[2]
        if error or mat == "N/A":
            continue
        comp = comp.split("/")[0].strip().upper()
        out.append((d, name, comp, mat.strip().upper()))
    return out


def _brute(d, watch=frozenset({"KM2"})):
    lines = [x for x in _clean() if x[0] <= d]
    files = {x[1] for x in lines}
    pair_files = {(x[2], x[3], x[1]) for x in lines}
    comp_files = {(x[2], x[1]) for x in lines}
    history = {(x[2], x[3]) for x in lines if x[0] < d}
    rows = set()
    for comp, mat in {(x[2], x[3]) for x in lines if x[0] == d}:
        fo = sum(1 for p in pair_files if p[:2] == (comp, mat))
        ct = sum(1 for c in comp_files if c[0] == comp)
        support = round(fo / len(files), 5)
        is_new = (comp, mat) not in history
        status = "New" if is_new else ("Rare" if support < 0.035 else "Not Rare")
        flag = "Critical" if comp in watch else "Safe"
        rows.add((d, comp, mat, is_new, fo, ct, support, round(fo / ct, 5), status, flag))
    return rows


def _inputs(spark, ws):
    members = spark.createDataFrame(MEMBERS, BOM_FILES_SCHEMA)
    lines = spark.createDataFrame(LINES, BOM_LINES_SCHEMA)
    watch = spark.createDataFrame([("KM2",)], "item_id string")
    arrivals = ws.path("arrivals")
    return members, lines, watch, arrivals


def _stage(members, arrivals, deliveries):
    for d in deliveries:
        members.filter(F.col("delivery_no") == d).coalesce(1).write.mode("append").parquet(arrivals)


def _run(spark, ws, lines, watch, arrivals, before_report=None):
    start_delivery_stream(spark, arrivals, lines, watch, ws, before_report=before_report).awaitTermination()


def _report_rows(spark, ws):
    return {tuple(r) for r in delivery_reports(spark, ws).collect()}


def test_stream_matches_brute_force_and_survives_a_failure(spark):
    ws = Workspace.fresh(spark, "test-stream")
    members, lines, watch, arrivals = _inputs(spark, ws)
    _stage(members, arrivals, [0, 1])
    _run(spark, ws, lines, watch, arrivals)
    _stage(members, arrivals, [2, 3])
    fired = []

    def fail_once(d):
        if d == 3 and not fired:
            fired.append(d)
            raise RuntimeError("stopped before the report")

    try:
        _run(spark, ws, lines, watch, arrivals, before_report=fail_once)
    except StreamingQueryException:
        pass
    assert fired == [3]
    _run(spark, ws, lines, watch, arrivals)
    expect = _brute(1) | _brute(2) | _brute(3)
    assert _report_rows(spark, ws) == expect
    # The pair new in delivery 1 is known by delivery 3.
    assert (3, "KM1", "M9") in {r[:3] for r in expect if not r[3]}
    batches = {r["batch_id"]: r["n_lines"] for r in history_batches(spark, ws).collect()}
    counts = {}
    for x in _clean():
        counts[x[0]] = counts.get(x[0], 0) + 1
    assert batches == counts


def test_replayed_delivery_changes_nothing(spark):
    ws = Workspace.fresh(spark, "test-replay")
    members, lines, watch, arrivals = _inputs(spark, ws)
    _stage(members, arrivals, [0, 1, 2, 3])
    _run(spark, ws, lines, watch, arrivals)
    reports = _report_rows(spark, ws)
    batches = {tuple(r) for r in history_batches(spark, ws).collect()}
    _stage(members, arrivals, [2])
    _run(spark, ws, lines, watch, arrivals)
    assert _report_rows(spark, ws) == reports
    assert {tuple(r) for r in history_batches(spark, ws).collect()} == batches


def test_members_arriving_apart_give_the_same_as_together(spark):
    """One member per file and micro-batch, the last one after a later delivery."""
    ws = Workspace.fresh(spark, "test-late")
    members, lines, watch, arrivals = _inputs(spark, ws)
    for member_id in (1, 2, 3, 4, 5, 7, 6):
        members.filter(F.col("member_id") == member_id).coalesce(1).write.mode("append").parquet(arrivals)
        start_delivery_stream(
            spark, arrivals, lines, watch, ws, max_files_per_trigger=1
        ).awaitTermination()
    assert _report_rows(spark, ws) == _brute(1) | _brute(2) | _brute(3)
    batches = {r["batch_id"]: r["n_lines"] for r in history_batches(spark, ws).collect()}
    assert batches == dict(Counter(x[0] for x in _clean()))


def test_a_whole_delivery_arriving_last_renews_the_later_reports(spark):
    ws = Workspace.fresh(spark, "test-last")
    members, lines, watch, arrivals = _inputs(spark, ws)
    for d in (0, 2, 3, 1):
        _stage(members, arrivals, [d])
        _run(spark, ws, lines, watch, arrivals)
    assert _report_rows(spark, ws) == _brute(1) | _brute(2) | _brute(3)


@pytest.mark.parametrize("step", [1, 2, 3, 4, 5])
def test_a_kill_at_any_step_loses_nothing(spark, monkeypatch, step):
    """Delivery 1 comes after the others, and the job dies after it has written
    the rows of its n-th batch but before they are logged."""
    ws = Workspace.fresh(spark, "test-kill")
    members, lines, watch, arrivals = _inputs(spark, ws)
    _stage(members, arrivals, [0, 2, 3])
    # A part of delivery 1 is there before, so its batch has to be replaced.
    members.filter("member_id = 4").coalesce(1).write.mode("append").parquet(arrivals)
    _run(spark, ws, lines, watch, arrivals)
    before = _report_rows(spark, ws)
    _stage(members, arrivals, [1])
    calls = []
    commits = store.commits

    def dying(*args):
        calls.append(args)
        if len(calls) == step:
            raise RuntimeError("killed")
        return commits(*args)

    # Publishing reads the log between writing the rows and adding its own row.
    monkeypatch.setattr(store, "commits", dying)
    try:
        _run(spark, ws, lines, watch, arrivals)
    except StreamingQueryException:
        pass
    monkeypatch.setattr(store, "commits", commits)
    assert len(calls) >= step
    assert {r[0] for r in _report_rows(spark, ws)} >= {r[0] for r in before}
    _run(spark, ws, lines, watch, arrivals)
    assert _report_rows(spark, ws) == _brute(1) | _brute(2) | _brute(3)
    batches = {r["batch_id"]: r["n_lines"] for r in history_batches(spark, ws).collect()}
    assert batches == dict(Counter(x[0] for x in _clean()))


def test_members_known_already_have_no_sheet_rows_read(spark, monkeypatch):
    ws = Workspace.fresh(spark, "test-known")
    members, lines, watch, _ = _inputs(spark, ws)
    read, clean = [], ingest.clean_lines
    monkeypatch.setattr(ingest, "clean_lines", lambda *a: read.append(a) or clean(*a))
    process_deliveries(members, lines, watch, ws)
    process_deliveries(members.filter("delivery_no = 2"), lines, watch, ws)
    assert len(read) == 1
    assert _report_rows(spark, ws) == _brute(1) | _brute(2) | _brute(3)
