"""The component forecast on small deliveries made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from bomlens.operators.forecast import component_forecast, forecast_errors
from bomlens.plans.common import BomTables

SCHEMA = "component string, delivery_no int, source_file string"


def _deliveries(n_deliveries, seed=5):
    """Files of made-up deliveries; component Ci is in a file at rate i / 20."""
    rng = random.Random(seed)
    rows = []
    for d in range(n_deliveries):
        for f in range(200 if d == 0 else 20):
            rows += [(f"C{i}", d, f"d{d}-{f}.xlsx") for i in range(1, 15) if rng.random() < i / 20]
    return rows


def _forecast(spark, rows):
    found = component_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r["component"]: r for r in found}


def _brute_force(rows, last):
    """The blend written out, with one sum per component and delivery."""
    files = {}
    for component, delivery, name in rows:
        files.setdefault((component, delivery), set()).add(name)
    sizes = {d: len({r[2] for r in rows if r[1] == d}) for d in range(last)}
    past = range(1, last)
    usual = sum(sizes[d] for d in past) / len(past)
    up = down = 0.0
    parts = {}
    for component in {r[0] for r in rows if r[1] < last}:
        y = {d: len(files.get((component, d), ())) for d in range(last)}
        steady = y[0] / sizes[0] * usual
        for d in past:
            others = sum(y[e] for e in past if e != d) / (len(past) - 1)
            up += (y[d] - steady) * (others - steady)
            down += (others - steady) ** 2
        parts[component] = (sum(y[d] for d in past) / len(past), steady)
    weight = min(1.0, max(0.0, up / down))
    return {c: weight * m + (1 - weight) * h for c, (m, h) in parts.items()}


def test_forecast_is_the_least_squares_blend(spark):
    rows = _deliveries(6)
    rows += [rows[0], ("new", 5, "d5-0.xlsx"), ("gone", 0, "d0-0.xlsx")]
    got = _forecast(spark, rows)
    expect = _brute_force(rows, 5)
    assert set(got) == set(expect) and "new" not in got
    for component, row in got.items():
        assert row["predicted_files"] == pytest.approx(expect[component])
        assert row["actual_files"] == len({r[2] for r in rows if r[:2] == (component, 5)})


def test_forecast_ignores_the_lines_of_the_last_delivery(spark):
    rows = _deliveries(5)
    changed = [r for r in rows if r[1] < 4] + [("C1", 4, "only.xlsx")]
    before, after = _forecast(spark, rows), _forecast(spark, changed)
    assert {c: r["predicted_files"] for c, r in before.items()} == {
        c: r["predicted_files"] for c, r in after.items()
    }
    assert after["C2"]["actual_files"] == 0


@pytest.mark.parametrize("n_deliveries", [0, 1, 2])
def test_no_forecast_without_an_earlier_delivery(spark, n_deliveries):
    assert _forecast(spark, _deliveries(n_deliveries)) == {}


def test_one_earlier_delivery_and_no_history(spark):
    got = _forecast(spark, [("C1", 1, "a.xlsx"), ("C1", 2, "b.xlsx")])
    assert got["C1"]["predicted_files"] == 0.5


def test_forecast_is_no_worse_than_the_plain_mean(spark, data_root):
    lines = BomTables.load(spark, os.path.join(data_root, "odd")).landed_lines()
    errors = forecast_errors(component_forecast(lines)).first()
    assert errors["forecast_error"] <= errors["mean_error"]
