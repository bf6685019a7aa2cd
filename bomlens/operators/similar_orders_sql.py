"""Reference SQL (DuckDB dialect) for the closest earlier orders."""

from __future__ import annotations

from bomlens.operators.ingest_sql import CLEAN_LINES_CTE

CLOSEST_ORDERS_SQL = (
    "WITH "
    + CLEAN_LINES_CTE
    + """,
incidences AS (
  SELECT DISTINCT source_type = 'To_be_Added' AS incoming, source_file, component, material FROM clean_lines
),
sizes AS (SELECT incoming, source_file, count(*) AS n FROM incidences GROUP BY ALL),
shared AS (
  SELECT a.source_file, k.source_file AS closest_file, count(*) AS n_shared
  FROM incidences a JOIN incidences k USING (component, material)
  WHERE a.incoming AND NOT k.incoming AND a.source_file != k.source_file
  GROUP BY ALL
),
ranked AS (
  SELECT s.*, k.n AS n_known, n_shared / (a.n + k.n - n_shared) AS similarity,
    row_number() OVER (PARTITION BY s.source_file ORDER BY similarity DESC, closest_file) AS place
  FROM shared s
  JOIN sizes a ON a.incoming AND a.source_file = s.source_file
  JOIN sizes k ON NOT k.incoming AND k.source_file = s.closest_file
)
SELECT a.source_file, r.closest_file, coalesce(r.similarity, 0) AS similarity,
  coalesce(r.n_shared, 0) AS n_shared, a.n - coalesce(r.n_shared, 0) AS n_added,
  coalesce(r.n_known - r.n_shared, 0) AS n_missing
FROM sizes a LEFT JOIN ranked r ON r.source_file = a.source_file AND r.place = 1
WHERE a.incoming"""
)
