"""Key-cardinality estimates stay within a few percent of the exact counts."""

from __future__ import annotations

import os

import pytest

from bomlens.operators.audit_sql import KEY_CARDINALITY_EXACT_SQL
from bomlens.plans import audit
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_estimates_close_to_exact(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {r["measure"]: r["estimate"] for r in audit.key_cardinality_estimate(spark, tables).collect()}
    _, rows = duckdb_rows(KEY_CARDINALITY_EXACT_SQL, tables)
    exact = dict(rows)
    assert set(got) == set(exact)
    for measure, n in exact.items():
        # rsd 0.01: allow four standard errors, and at least one key.
        assert abs(got[measure] - n) <= max(1.0, 0.04 * n), (measure, got[measure], n)
