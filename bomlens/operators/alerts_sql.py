"""Reference SQL (DuckDB dialect) for the buyer alerts."""

from __future__ import annotations

from bomlens.operators.metrics_sql import PAIR_FACTS_CTE, round5_sql
from bomlens.operators.mining_sql import MINING_CTE
from bomlens.operators.reports_sql import REPORTS_CTE

ORDER_RISK_SQL = (
    "WITH "
    + REPORTS_CTE
    + """
SELECT o.source_file, count(*) AS n_pairs,
  count(*) FILTER (c.status = 'New') AS n_new,
  count(*) FILTER (c.status = 'Rare') AS n_rare,
  count(*) FILTER (c.critical_flag = 'Critical') AS n_critical,
  1 - CAST(sum(CAST(round(m.support_confidence_sum * 100000) AS BIGINT)) AS BIGINT)
    / (count(*) * 100000) / 2 AS risk_score
FROM (SELECT DISTINCT source_file, component, material FROM clean_lines
      WHERE source_type = 'To_be_Added') o
JOIN pair_catalog c USING (component, material)
JOIN pair_metrics m USING (component, material)
GROUP BY o.source_file"""
)

MATERIAL_SWITCHES_SQL = (
    "WITH "
    + REPORTS_CTE
    + """,
past AS (
  SELECT component, material, count(DISTINCT source_file) AS n,
    row_number() OVER (PARTITION BY component
                       ORDER BY count(DISTINCT source_file) DESC, material) AS place
  FROM clean_lines WHERE source_type = 'Historical' GROUP BY component, material
),
known AS (
  SELECT component, count(DISTINCT source_file) AS n
  FROM clean_lines WHERE source_type = 'Historical' GROUP BY component
)
SELECT i.component, i.material, count(DISTINCT i.source_file) AS incoming_files,
  u.material AS usual_material, u.n AS usual_files, k.n AS component_files, u.n / k.n AS usual_share
FROM clean_lines i
ANTI JOIN history_pairs h USING (component, material)
JOIN past u ON u.component = i.component AND u.place = 1
JOIN known k ON k.component = i.component
WHERE i.source_type = 'To_be_Added'
GROUP BY ALL"""
)

RARITY_CHANGES_SQL = (
    "WITH "
    + REPORTS_CTE
    + """,
inbox AS (SELECT DISTINCT delivery_no AS d FROM clean_lines WHERE source_type = 'To_be_Added'),
totals AS (
  SELECT d, count(DISTINCT source_file) FILTER (delivery_no < d) AS n_before,
    count(DISTINCT source_file) AS n_after
  FROM inbox JOIN clean_lines ON delivery_no <= d GROUP BY d
),
pairs AS (
  SELECT d, component, material, count(DISTINCT source_file) FILTER (delivery_no < d) AS before,
    count(DISTINCT source_file) AS after
  FROM inbox JOIN clean_lines ON delivery_no <= d GROUP BY d, component, material
),
states AS (
  SELECT d AS delivery_no, component, material,
    """
    + round5_sql("before / n_before")
    + """ AS support_before,
    """
    + round5_sql("after / n_after")
    + """ AS support_after
  FROM pairs JOIN totals USING (d) WHERE before > 0
)
SELECT *,
  CASE WHEN support_before < CAST(0.035 AS DOUBLE) THEN 'Rare' ELSE 'Not Rare' END AS status_before,
  CASE WHEN support_after < CAST(0.035 AS DOUBLE) THEN 'Rare' ELSE 'Not Rare' END AS status_after
FROM states
WHERE (support_before < CAST(0.035 AS DOUBLE)) != (support_after < CAST(0.035 AS DOUBLE))"""
)

MISSING_COMPANIONS_SQL = (
    "WITH "
    + MINING_CTE
    + """,
orders AS (
  SELECT DISTINCT source_file, component, material FROM clean_lines_lean WHERE source_type = 'To_be_Added'
)
SELECT o.source_file, r.consequent_component AS component, r.consequent_material AS material,
  count(*) AS n_rules, max(r.confidence) AS confidence,
  EXISTS (SELECT 1 FROM orders x WHERE x.source_file = o.source_file
          AND x.component = r.consequent_component) AS other_material
FROM orders o
JOIN h_rules r ON r.antecedent_component = o.component AND r.antecedent_material = o.material
WHERE NOT EXISTS (SELECT 1 FROM orders x WHERE x.source_file = o.source_file
  AND x.component = r.consequent_component AND x.material = r.consequent_material)
GROUP BY ALL"""
)

MATERIAL_EXPOSURE_SQL = (
    "WITH "
    + PAIR_FACTS_CTE
    + """,
bound AS (SELECT component FROM clean_lines GROUP BY component HAVING count(DISTINCT material) = 1)
SELECT material, count(DISTINCT source_file) AS n_files, count(DISTINCT component) AS n_components,
  count(DISTINCT component) FILTER (component IN (SELECT component FROM bound)) AS n_bound,
  count(DISTINCT component) FILTER (component IN (SELECT component FROM bound)
    AND component IN (SELECT component FROM critical_flags WHERE critical_flag = 'Critical')) AS n_bound_critical,
  count(DISTINCT source_file) FILTER (component IN (SELECT component FROM bound)) AS n_files_stopped
FROM clean_lines GROUP BY material"""
)
