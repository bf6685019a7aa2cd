"""Reference SQL (DuckDB dialect) for the intake audits."""

from __future__ import annotations

from bomlens.operators.metrics_sql import PAIR_FACTS_CTE

AUDIT_CTE = (
    PAIR_FACTS_CTE
    + """,
archives AS (
  SELECT delivery_no, min(archive) AS archive, min(received_at) AS received_at,
    count(*) AS n_members
  FROM bom_files GROUP BY delivery_no
),
pair_first_seen AS (
  SELECT p.component, p.material, p.first_delivery, a.received_at AS first_received_at,
    p.n_deliveries
  FROM (SELECT component, material, min(delivery_no) AS first_delivery,
          count(DISTINCT delivery_no) AS n_deliveries
        FROM clean_lines GROUP BY component, material) p
  LEFT JOIN archives a ON a.delivery_no = p.first_delivery
)"""
)


def _over_audit(select: str) -> str:
    return "WITH " + AUDIT_CTE + "\n" + select


PAIR_FIRST_SEEN_SQL = _over_audit("SELECT * FROM pair_first_seen")
DELIVERY_SUMMARY_SQL = _over_audit(
    """SELECT a.delivery_no, a.archive, a.received_at, a.n_members,
  coalesce(k.n, 0) AS n_kept, coalesce(s.n, 0) AS n_skipped, coalesce(l.n_lines, 0) AS n_lines,
  coalesce(l.n_files, 0) AS n_files, coalesce(l.n_pairs, 0) AS n_pairs,
  coalesce(f.n, 0) AS n_new_pairs
FROM archives a
LEFT JOIN (SELECT delivery_no, count(*) AS n FROM kept_members GROUP BY ALL) k USING (delivery_no)
LEFT JOIN (SELECT delivery_no, count(*) AS n FROM gated_members
           WHERE NOT (readable AND cpos > 0 AND mpos > 0) GROUP BY ALL) s USING (delivery_no)
LEFT JOIN (SELECT delivery_no, count(*) AS n_lines, count(DISTINCT source_file) AS n_files,
             count(DISTINCT (component, material)) AS n_pairs
           FROM clean_lines GROUP BY ALL) l USING (delivery_no)
LEFT JOIN (SELECT first_delivery AS delivery_no, count(*) AS n FROM pair_first_seen GROUP BY ALL) f
  USING (delivery_no)"""
)
RESENT_FILES_SQL = _over_audit(
    """SELECT source_file, count(*) AS n_members, min(delivery_no) AS first_delivery,
  max(delivery_no) AS last_delivery, count(DISTINCT delivery_no) AS n_deliveries
FROM kept_members GROUP BY source_file HAVING count(*) >= 2"""
)
DUPLICATE_LINES_SQL = _over_audit(
    """SELECT member_id, source_file, component, material, description, count(*) AS n_rows,
  min(row_no) AS first_row_no
FROM clean_lines GROUP BY member_id, source_file, component, material, description
HAVING count(*) >= 2"""
)
KEY_CARDINALITY_EXACT_SQL = _over_audit(
    """SELECT 'components' AS measure, CAST(count(DISTINCT component) AS DOUBLE) AS estimate
FROM clean_lines
UNION ALL SELECT 'materials', count(DISTINCT material) FROM clean_lines
UNION ALL SELECT 'pairs', count(DISTINCT (component, material)) FROM clean_lines
UNION ALL SELECT 'files', count(DISTINCT source_file) FROM clean_lines"""
)
UNMATCHED_WATCH_ITEMS_SQL = _over_audit(
    """SELECT item_id FROM watch_list
WHERE item_id NOT IN (SELECT component FROM clean_lines)"""
)
