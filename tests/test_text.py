"""Cell-text rules: missing values, stripping, component codes, file names.

The cell texts are made up for the test, in the shapes the sheets hold.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from bomlens.functions.text import base_name, canonical_component, cell_at, is_missing, round5, strip_upper


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_missing_texts(spark):
    for text in ["N/A", "NULL", "nan", "#N/A", "None", "NA", "n/a", "null", "<NA>", "-NaN", "", None]:
        assert _one(spark, is_missing, text) is True, text
    # A lone space and padded texts are not missing: they are stripped later.
    for text in [" ", "KM1", " N/A", "Nan", "NONE"]:
        assert _one(spark, is_missing, text) is False, text


def test_strip_upper(spark):
    assert _one(spark, strip_upper, "\t fe-235-hr 2.0 　") == "FE-235-HR 2.0"
    assert _one(spark, strip_upper, "straße") == "STRASSE"
    assert _one(spark, strip_upper, " ") == ""


def test_canonical_component(spark):
    cases = {
        "KM1234567G01/A": "KM1234567",
        "xKM1234567/B": "KM1234567",
        "km1234567/b": "KM1234567",
        " KM3100417 ": "KM3100417",
        "D12345/b": "D12345",
        "/x": "",
        "KM": "KM",
        "12345": "12345",
        "KM１２": "KM１２",
    }
    for raw, code in cases.items():
        assert _one(spark, canonical_component, raw) == code, raw


def test_component_rule_is_not_idempotent(spark):
    once = _one(spark, canonical_component, "km1g01/a")
    assert once == "KM1G01"
    assert _one(spark, canonical_component, once) == "KM1"


def test_base_name(spark):
    assert _one(spark, base_name, "a/b/c.xlsx") == "c.xlsx"
    assert _one(spark, base_name, "c.xlsx") == "c.xlsx"


def test_cell_at_short_rows(spark):
    df = spark.createDataFrame(
        [(["a", None], 1), (["a", None], 2), (["a"], 3), ([], 1), (["a"], None)],
        "cells array<string>, pos int",
    )
    got = [r["v"] for r in df.select(cell_at(F.col("cells"), F.col("pos")).alias("v")).collect()]
    assert got == ["a", None, None, None, None]


def test_round5_halves_to_even(spark):
    df = spark.createDataFrame([(0.125,), (1 / 3,), (2 / 3,)], "v double")
    got = [r["r"] for r in df.select((round5(F.col("v") / 10000)).alias("r")).collect()]
    assert got == [0.00001, 0.00003, 0.00007]
