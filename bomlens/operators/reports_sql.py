"""Reference SQL (DuckDB dialect) for the screening and catalog reports."""

from __future__ import annotations

from bomlens.operators.metrics_sql import PAIR_FACTS_CTE

_RARE = "CASE WHEN m.support < CAST(0.035 AS DOUBLE) THEN 'Rare' ELSE 'Not Rare' END"

REPORTS_CTE = (
    PAIR_FACTS_CTE
    + """,
historical_report AS (
  SELECT h.component, h.material, h.description, h.source_file, h.source_type, c.critical_flag,
    m.file_occurrence, m.component_total, m.support, m.confidence, m.support_confidence_sum,
    """
    + _RARE
    + """ AS status
  FROM first_history h JOIN pair_metrics m USING (component, material)
  JOIN critical_flags c USING (component)
),
incoming_report AS (
  SELECT i.component, i.material, i.description, i.source_file, i.source_type, c.critical_flag,
    hp.component IS NULL AS is_new,
    m.file_occurrence, m.component_total, m.support, m.confidence, m.support_confidence_sum,
    CASE WHEN hp.component IS NULL THEN 'New' ELSE """
    + _RARE
    + """ END AS status
  FROM first_incoming i JOIN pair_metrics m USING (component, material)
  JOIN critical_flags c USING (component)
  LEFT JOIN history_pairs hp USING (component, material)
),
pair_catalog AS (
  SELECT m.component, m.material, m.file_occurrence, m.support, m.confidence, w.source_files,
    f.description, c.critical_flag,
    CASE WHEN hp.component IS NULL THEN 'New' ELSE """
    + _RARE
    + """ END AS status,
    hp.component IS NULL AS highlight
  FROM pair_metrics m JOIN where_used w USING (component, material)
  JOIN first_lines f USING (component, material)
  JOIN critical_flags c USING (component)
  LEFT JOIN history_pairs hp USING (component, material)
)"""
)


def _over_reports(select: str) -> str:
    return "WITH " + REPORTS_CTE + "\n" + select


HISTORICAL_REPORT_SQL = _over_reports("SELECT * FROM historical_report")
INCOMING_REPORT_SQL = _over_reports("SELECT * FROM incoming_report")
MERGED_REPORT_SQL = _over_reports(
    """SELECT component, material, description, source_file, source_type, critical_flag,
  CAST(NULL AS BOOLEAN) AS is_new, file_occurrence, component_total, support, confidence,
  support_confidence_sum, status, false AS highlight
FROM historical_report
UNION ALL
SELECT component, material, description, source_file, source_type, critical_flag, is_new,
  file_occurrence, component_total, support, confidence, support_confidence_sum, status,
  true AS highlight
FROM incoming_report"""
)
TOTAL_COUNT_REPORT_SQL = _over_reports(
    """SELECT t.component, t.material, t.total_count, f.description, c.critical_flag,
  m.file_occurrence, m.component_total, m.support, m.confidence, m.support_confidence_sum,
  """
    + _RARE
    + """ AS status
FROM pair_line_counts t JOIN first_lines f USING (component, material)
JOIN critical_flags c USING (component) JOIN pair_metrics m USING (component, material)"""
)
PAIR_CATALOG_SQL = _over_reports("SELECT * FROM pair_catalog")
NEW_PAIRS_SQL = _over_reports(
    """SELECT component, material, file_occurrence, support, confidence, source_files,
  description, critical_flag, status
FROM pair_catalog WHERE status = 'New'"""
)
RARE_PAIRS_SQL = _over_reports(
    """SELECT component, material, file_occurrence, support, source_files, critical_flag
FROM pair_catalog WHERE status = 'Rare'"""
)
CRITICAL_NEW_PAIRS_SQL = _over_reports(
    """SELECT component, material, file_occurrence, support, source_files, description
FROM pair_catalog WHERE status = 'New' AND critical_flag = 'Critical'"""
)
PRIORITY_SUMMARY_SQL = _over_reports(
    """SELECT row_number() OVER (ORDER BY support_confidence_sum DESC, component, material)
    AS priority_rank,
  component, material, file_occurrence, support, confidence, support_confidence_sum
FROM pair_metrics"""
)
MERGED_LINES_SQL = _over_reports(
    """SELECT member_id, row_no, component, material, description, source_file, source_type,
  source_type = 'To_be_Added' AS highlight
FROM clean_lines"""
)
