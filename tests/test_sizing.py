"""Shuffles follow the size of the tables and hold no rows that a job drops."""

from __future__ import annotations

import pytest

from bomlens.config import DEFAULT_CONFIG
from bomlens.operators import ingest, sizing
from bomlens.plans import common, jobs, mining
from bomlens.sources.tables import BOM_FILES_SCHEMA, BOM_LINES_SCHEMA, WATCH_ITEMS_SCHEMA


@pytest.fixture
def folder(spark, tmp_path):
    """Ten history members with ten rows each."""
    header = [DEFAULT_CONFIG.component_header, DEFAULT_CONFIG.material_header]
    files = [(m, "history.zip", "history", 0, None, m, f"a/{m}.xlsx", None, 1, header, None) for m in range(10)]
    lines = [(m, r, [f"KM{r}", "STEEL"]) for m in range(10) for r in range(1, 11)]
    for name, rows, schema in (
        ("bom_files", files, BOM_FILES_SCHEMA),
        ("bom_lines", lines, BOM_LINES_SCHEMA),
        ("watch_items", [], WATCH_ITEMS_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    before = spark.conf.get(sizing.SHUFFLE_PARTITIONS)
    yield str(tmp_path)
    spark.conf.set(sizing.SHUFFLE_PARTITIONS, before)


def test_large_tables_get_more_shuffle_partitions(spark, folder, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", 4)
    spark.conf.set(sizing.SHUFFLE_PARTITIONS, 2)
    common.BomTables.load(spark, folder)
    assert spark.conf.get(sizing.SHUFFLE_PARTITIONS) == "25"
    spark.conf.set(sizing.SHUFFLE_PARTITIONS, 40)
    common.BomTables.load(spark, folder)
    assert spark.conf.get(sizing.SHUFFLE_PARTITIONS) == "40"


def test_rules_drop_rows_of_other_members_before_any_shuffle(spark, folder):
    lines = mining.rules_lines(common.BomTables.load(spark, folder))
    assert {r["member_id"] for r in lines.collect()} == set(range(5))
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    rows = next(part for part in plan.split("Join ") if "cells" in part and "Relation" in part)
    assert rows.startswith("LeftSemi")


def test_dropped_lines_shuffles_only_rows_with_a_missing_cell(spark, folder, monkeypatch):
    t = common.BomTables.load(spark, folder)
    # The two rows with gaps are made up for the test: a short one and one with a missing text.
    gaps = spark.createDataFrame([(3, 11, ["KM1"]), (4, 11, ["N/A", "STEEL"])], BOM_LINES_SCHEMA)
    joined, screen = [], ingest.screened_rows
    monkeypatch.setattr(ingest, "screened_rows", lambda f, rows, *a: joined.append(rows.count()) or screen(f, rows, *a))
    dropped = ingest.dropped_lines(t.bom_files, t.bom_lines.unionByName(gaps))
    assert {(r["member_id"], r["reason"]) for r in dropped.collect()} == {(3, "missing_material"), (4, "missing_component")}
    assert joined == [2]


def test_export_screens_the_sheet_rows_once(spark, folder, monkeypatch):
    calls, screen = [], ingest.screened_rows
    monkeypatch.setattr(ingest, "screened_rows", lambda *a: calls.append(a) or screen(*a))
    counts = jobs.report_export(spark, folder).collect()
    assert {r["report"]: r["n_rows"] for r in counts}["merged_lines"] == 100
    assert len(calls) == 1
