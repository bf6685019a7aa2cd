"""Four small BOM files made up for the test, with results worked out by hand."""

from __future__ import annotations

import pytest

from bomlens.config import BomConfig
from bomlens.operators import classify, metrics, mining, prune, reports
from bomlens.plans.common import BomTables
from bomlens.sources.tables import BOM_FILES_SCHEMA, BOM_LINES_SCHEMA, WATCH_ITEMS_SCHEMA

HEADER = ["Component", "kmfg material", "Description / TITLE"]
FILES = {
    "h1.xlsx": [
        ["KM100G01/A", " steel ", "Bracket"],
        ["KM100G02", "STEEL", "Bracket dup"],
        ["KM200", "alu", "Panel"],
        ["KM300", "zinc", None],
    ],
    "h2.xlsx": [["xKM100", "steel"], ["KM200", "alu"], ["ab-7/2", "pvc"]],
    "h3.xlsx": [["KM100", "brass", "Bracket B"], ["KM400", None, "No material"]],
    "n1.xlsx": [
        ["KM100", "steel", "Bracket v2"],
        ["KM200", "copper", "Panel Cu"],
        ["KM200", "copper", "Panel Cu 2"],
        ["km100g01/a", "steel", "Lower case"],
    ],
}
WATCHED = [" km200 ", None, "KM100G01"]
#: With four files no pair is below the usual share of 3.5%.
CONFIG = BomConfig(rarity_threshold=0.3)


@pytest.fixture(scope="module")
def tables(spark):
    members, rows = [], []
    for n, (name, lines) in enumerate(FILES.items(), 1):
        role, delivery = ("inbox", 1) if name == "n1.xlsx" else ("history", 0)
        header = HEADER[:2] if name == "h2.xlsx" else HEADER
        members.append((n, f"{role}.zip", role, delivery, None, n, f"boms/{name}", None, 1, header, None))
        rows += [(n, place, cells) for place, cells in enumerate(lines, 1)]
    return BomTables(
        spark.createDataFrame(members, BOM_FILES_SCHEMA),
        spark.createDataFrame(rows, BOM_LINES_SCHEMA),
        spark.createDataFrame([(item, None) for item in WATCHED], WATCH_ITEMS_SCHEMA),
    )


@pytest.fixture(scope="module")
def lines(tables):
    return tables.landed_lines(CONFIG)


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_catalog(tables, lines):
    catalog = reports.pair_catalog(lines, tables.watch_list(), CONFIG)
    columns = [c for c in catalog.columns if c != "highlight"]
    assert _rows(catalog, *columns) == {
        ("AB-7", "PVC", 1, 0.25, 1.0, "h2.xlsx", "", "Safe", "Rare"),
        ("KM100", "BRASS", 1, 0.25, 0.25, "h3.xlsx", "Bracket B", "Safe", "Rare"),
        ("KM100", "STEEL", 3, 0.75, 0.75, "h1.xlsx, h2.xlsx, n1.xlsx", "Bracket", "Safe", "Not Rare"),
        ("KM100G01", "STEEL", 1, 0.25, 1.0, "n1.xlsx", "Lower case", "Critical", "New"),
        ("KM200", "ALU", 2, 0.5, 0.66667, "h1.xlsx, h2.xlsx", "Panel", "Critical", "Not Rare"),
        ("KM200", "COPPER", 1, 0.25, 0.33333, "n1.xlsx", "Panel Cu", "Critical", "New"),
    }


def test_screening_reports(tables, lines):
    watched = tables.watch_list()
    incoming = reports.incoming_report(lines, watched, CONFIG)
    assert _rows(incoming, "component", "material", "description", "status") == {
        ("KM100", "STEEL", "Bracket v2", "Not Rare"),
        ("KM200", "COPPER", "Panel Cu", "New"),
        ("KM100G01", "STEEL", "Lower case", "New"),
    }
    assert _rows(reports.total_count_report(lines, watched, CONFIG), "component", "material", "total_count", "status") == {
        ("AB-7", "PVC", 1, "Rare"),
        ("KM100", "BRASS", 1, "Rare"),
        ("KM100", "STEEL", 4, "Not Rare"),
        ("KM100G01", "STEEL", 1, "Rare"),
        ("KM200", "ALU", 2, "Not Rare"),
        ("KM200", "COPPER", 2, "Rare"),
    }
    assert reports.merged_report(lines, watched, CONFIG).count() == 7
    assert reports.merged_lines(lines).count() == 11


def test_sums_of_support_and_confidence(lines):
    assert _rows(metrics.pair_metrics(lines), "component", "material", "component_total", "support_confidence_sum") == {
        ("AB-7", "PVC", 1, 1.25),
        ("KM100", "BRASS", 4, 0.5),
        ("KM100", "STEEL", 4, 1.5),
        ("KM100G01", "STEEL", 1, 1.25),
        ("KM200", "ALU", 3, 1.16667),
        ("KM200", "COPPER", 3, 0.58333),
    }


def test_decile_cuts_and_novel_lines(lines):
    histogram = prune.count_histogram(prune.line_value_counts(lines))
    assert {r["key_kind"]: r["cut"] for r in prune.quantile_cuts(histogram).collect()} == pytest.approx(
        {"component": 4.7, "material": 3.8, "source_file": 3.7}
    )
    assert _rows(classify.novel_lines(lines), "member_id", "row_no") == {(4, 2), (4, 3), (4, 4)}


def test_rules_of_the_history(tables):
    history = tables.clean_lines_lean(CONFIG).where("source_type = 'Historical'")
    rules = mining.decode_rules(mining.pair_rules(history)).collect()
    third, both = pytest.approx(1 / 3), pytest.approx(2 / 3)
    expected = [
        ("AB-7", "ALU", third, 1.0), ("AB-7", "STEEL", third, 1.0),
        ("KM100", "ALU", both, 1.0), ("KM100", "PVC", third, 0.5), ("KM100", "ZINC", third, 0.5),
        ("KM200", "PVC", third, 0.5), ("KM200", "STEEL", both, 1.0), ("KM200", "ZINC", third, 0.5),
        ("KM300", "ALU", third, 1.0), ("KM300", "STEEL", third, 1.0),
    ]
    assert sorted((r["component"], r["material"], r["support"], r["confidence"]) for r in rules) == expected
    assert [r["lift"] for r in rules] == pytest.approx([1.5] * 10)
