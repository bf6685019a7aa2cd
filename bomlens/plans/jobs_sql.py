"""Reference SQL (DuckDB dialect) for the whole jobs.

Each constant states what the job query of the same name returns over the
views ``bom_files``, ``bom_lines`` and ``watch_items``, for one run in a
fresh workspace; the tests compare the job's rows with it.
"""

from __future__ import annotations

from bomlens.operators import metrics_sql, mining_sql, reports_sql
from bomlens.operators.metrics_sql import PAIR_FACTS_CTE

_HISTORY_COLUMNS = "member_id, row_no, source_file, component, material, description"

# The screening job's history: the initial history, then the incoming
# lines of pairs the history lacked.
ABSORB_NOVEL_PAIRS_SQL = (
    "WITH "
    + PAIR_FACTS_CTE
    + f"""
SELECT {_HISTORY_COLUMNS}, CAST(0 AS INTEGER) AS batch_id
FROM clean_lines WHERE source_type = 'Historical'
UNION ALL
SELECT {_HISTORY_COLUMNS}, CAST(1 AS INTEGER) AS batch_id
FROM clean_lines l ANTI JOIN history_pairs h USING (component, material)
WHERE l.source_type = 'To_be_Added'"""
)

# The catalog job's history: the initial history, then every incoming line.
ABSORB_FILES_SQL = (
    "WITH "
    + PAIR_FACTS_CTE
    + f"""
SELECT {_HISTORY_COLUMNS},
  CAST(CASE WHEN source_type = 'Historical' THEN 0 ELSE 1 END AS INTEGER) AS batch_id
FROM clean_lines"""
)

# Stage counts of one catalog run.
RUN_STATISTICS_SQL = (
    "WITH "
    + mining_sql.MINING_CTE
    + """
SELECT 'clean_lines' AS measure, count(*) AS n FROM clean_lines
UNION ALL SELECT 'watch_ids', count(*) FROM watch_list
UNION ALL SELECT 'pairs', count(*) FROM pair_metrics
UNION ALL SELECT 'top_components', count(*) FROM decile_keys WHERE key_kind = 'component'
UNION ALL SELECT 'top_materials', count(*) FROM decile_keys WHERE key_kind = 'material'
UNION ALL SELECT 'top_files', count(*) FROM decile_keys WHERE key_kind = 'source_file'
UNION ALL SELECT 'pruned_lines', count(*) FROM top_decile_lines
UNION ALL SELECT 'selected_files', count(*) FROM top_files
UNION ALL SELECT 'frequent_items', count(*)
  FROM (SELECT DISTINCT component, material, status FROM frequent_item_lines)
UNION ALL SELECT 'mined_lines', count(*) FROM frequent_item_lines
UNION ALL SELECT 'rules', count(*) FROM s_rules"""
)

EXPORTED_REPORTS_SQL = {
    "historical_report": reports_sql.HISTORICAL_REPORT_SQL,
    "incoming_report": reports_sql.INCOMING_REPORT_SQL,
    "merged_report": reports_sql.MERGED_REPORT_SQL,
    "pair_metrics": metrics_sql.PAIR_METRICS_SQL,
    "total_count_report": reports_sql.TOTAL_COUNT_REPORT_SQL,
    "pair_catalog": reports_sql.PAIR_CATALOG_SQL,
    "new_pairs": reports_sql.NEW_PAIRS_SQL,
    "priority_summary": reports_sql.PRIORITY_SUMMARY_SQL,
    "merged_lines": reports_sql.MERGED_LINES_SQL,
    "status_rules": mining_sql.STATUS_RULES_SQL,
    "historical_rules": mining_sql.HISTORICAL_RULES_SQL,
}

# One row per exported report with the row count of its query.
REPORT_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({sql})"
    for name, sql in EXPORTED_REPORTS_SQL.items()
)
