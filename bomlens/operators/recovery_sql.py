"""Reference SQL (DuckDB dialect) for the recovered lines."""

from __future__ import annotations

from bomlens.operators.ingest_sql import component_sql, missing_sql, strip_upper_sql
from bomlens.operators.metrics_sql import PAIR_FACTS_CTE

RECOVERED_LINES_SQL = (
    "WITH "
    + PAIR_FACTS_CTE
    + f""",
loose AS (
  SELECT member_id, source_file, list_transform(sheet_header, lambda x: {strip_upper_sql("x")}) AS names
  FROM gated_members WHERE readable AND NOT (cpos > 0 AND mpos > 0)
),
under_names AS (
  SELECT DISTINCT l.member_id, l.row_no, m.source_file,
    l.cells[list_position(names, 'COMPONENT')] AS c,
    l.cells[coalesce(list_position(names, 'KMFG MATERIAL'), list_position(names, 'MATERIAL'))] AS m
  FROM loose m JOIN bom_lines l USING (member_id)
),
usual AS (
  SELECT component, material, confidence,
    row_number() OVER (PARTITION BY component ORDER BY file_occurrence DESC, material) AS place
  FROM pair_metrics WHERE material != ''
),
blank AS (
  SELECT DISTINCT l.member_id, l.row_no, f.source_file, {component_sql("l.cells[f.component_pos]")} AS component
  FROM conforming f JOIN bom_lines l USING (member_id)
  WHERE NOT {missing_sql("l.cells[f.component_pos]")} AND {missing_sql("l.cells[f.material_pos]")}
)
SELECT member_id, row_no, source_file, 'header' AS repair, {component_sql("c")} AS component,
  {strip_upper_sql("m")} AS material, CAST(NULL AS DOUBLE) AS confidence
FROM under_names WHERE NOT {missing_sql("c")} AND NOT {missing_sql("m")}
UNION ALL
SELECT member_id, row_no, source_file, 'material', component, u.material, u.confidence
FROM blank LEFT JOIN (SELECT * FROM usual WHERE place = 1) u USING (component)"""
)
