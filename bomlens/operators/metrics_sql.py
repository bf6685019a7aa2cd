"""Reference SQL (DuckDB dialect) for the pair-metric queries."""

from __future__ import annotations

from bomlens.operators.ingest_sql import CLEAN_LINES_CTE, WATCH_LIST_CTE


def round5_sql(expr: str) -> str:
    """Five decimals, halves to even, on the double value."""
    return f"(round_even(({expr}) * 100000.0, 0) / 100000.0)"


PAIR_FACTS_CTE = (
    CLEAN_LINES_CTE
    + ","
    + WATCH_LIST_CTE
    + """,
pair_files AS (SELECT DISTINCT component, material, source_file FROM clean_lines),
file_total AS (SELECT count(DISTINCT source_file) AS n_files FROM clean_lines),
pair_file_counts AS (
  SELECT component, material, count(*) AS file_occurrence
  FROM pair_files GROUP BY component, material
),
component_totals AS (
  SELECT component, count(DISTINCT source_file) AS component_total
  FROM pair_files GROUP BY component
),
pair_metrics AS (
  SELECT p.component, p.material, p.file_occurrence, c.component_total,
    """
    + round5_sql("p.file_occurrence / f.n_files")
    + """ AS support,
    """
    + round5_sql("p.file_occurrence / c.component_total")
    + """ AS confidence,
    """
    + round5_sql("p.file_occurrence / f.n_files + p.file_occurrence / c.component_total")
    + """ AS support_confidence_sum
  FROM pair_file_counts p JOIN component_totals c USING (component) CROSS JOIN file_total f
),
ordered_lines AS (
  SELECT *,
    row_number() OVER (PARTITION BY component, material
                       ORDER BY delivery_no, member_seq, row_no, member_id) AS rn_all,
    row_number() OVER (PARTITION BY component, material, source_type
                       ORDER BY delivery_no, member_seq, row_no, member_id) AS rn_side
  FROM clean_lines
),
first_lines AS (
  SELECT component, material, description, source_file, source_type, member_id, row_no
  FROM ordered_lines WHERE rn_all = 1
),
first_history AS (
  SELECT component, material, description, source_file, source_type
  FROM ordered_lines WHERE rn_side = 1 AND source_type = 'Historical'
),
first_incoming AS (
  SELECT component, material, description, source_file, source_type
  FROM ordered_lines WHERE rn_side = 1 AND source_type = 'To_be_Added'
),
pair_line_counts AS (
  SELECT component, material, count(*) AS total_count FROM clean_lines GROUP BY component, material
),
where_used AS (
  SELECT component, material, string_agg(source_file, ', ' ORDER BY source_file) AS source_files,
    count(*) AS n_files
  FROM pair_files GROUP BY component, material
),
history_pairs AS (
  SELECT DISTINCT component, material FROM clean_lines WHERE source_type = 'Historical'
),
critical_flags AS (
  SELECT DISTINCT l.component,
    CASE WHEN w.item_id IS NOT NULL THEN 'Critical' ELSE 'Safe' END AS critical_flag
  FROM (SELECT DISTINCT component FROM clean_lines) l
  LEFT JOIN watch_list w ON l.component = w.item_id
)"""
)


def _over_facts(select: str) -> str:
    return "WITH " + PAIR_FACTS_CTE + "\n" + select


FILE_TOTAL_SQL = _over_facts("SELECT n_files FROM file_total")
PAIR_FILES_SQL = _over_facts("SELECT component, material, source_file FROM pair_files")
PAIR_FILE_COUNTS_SQL = _over_facts("SELECT * FROM pair_file_counts")
COMPONENT_TOTALS_SQL = _over_facts("SELECT * FROM component_totals")
PAIR_METRICS_SQL = _over_facts("SELECT * FROM pair_metrics")
FIRST_LINES_SQL = _over_facts("SELECT * FROM first_lines")
PAIR_LINE_COUNTS_SQL = _over_facts("SELECT * FROM pair_line_counts")
WHERE_USED_SQL = _over_facts("SELECT * FROM where_used")
CRITICAL_FLAGS_SQL = _over_facts("SELECT * FROM critical_flags")
NEWNESS_MARKS_SQL = _over_facts(
    """SELECT DISTINCT l.component, l.material, h.component IS NULL AS is_new
FROM clean_lines l LEFT JOIN history_pairs h USING (component, material)
WHERE l.source_type = 'To_be_Added'"""
)
NOVEL_LINES_SQL = _over_facts(
    """SELECT l.member_id, l.row_no, l.source_file, l.component, l.material, l.description
FROM clean_lines l ANTI JOIN history_pairs h USING (component, material)
WHERE l.source_type = 'To_be_Added'"""
)
