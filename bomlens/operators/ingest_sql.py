"""Reference SQL (DuckDB dialect) for the ingest queries.

Each constant is a complete query over the views ``bom_files``,
``bom_lines`` and ``watch_items`` and states what the Spark operator of
the same name returns; the tests run both and compare the rows. The
``*_CTE`` pieces are shared by the metric and report SQL.
"""

from __future__ import annotations

from bomlens.functions.text import MISSING_TEXTS, WHITESPACE

MISSING_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TEXTS) + ")"
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def missing_sql(expr: str) -> str:
    """SQL test for a missing cell."""
    return f"({expr} IS NULL OR {expr} IN {MISSING_SQL})"


def strip_upper_sql(expr: str) -> str:
    """SQL strip and full upper-casing; DuckDB maps "ß" to "ẞ", Python and
    Java to "SS"."""
    return f"replace(upper(trim({expr}, {WHITESPACE_SQL})), 'ẞ', 'SS')"


def component_sql(expr: str) -> str:
    """SQL canonical component code."""
    code = (
        f"CASE WHEN regexp_matches({expr}, 'KM\\p{{Nd}}+') "
        f"THEN regexp_extract({expr}, 'KM\\p{{Nd}}+') ELSE split_part({expr}, '/', 1) END"
    )
    return strip_upper_sql(code)


KEPT_MEMBERS_CTE = """
kept_members AS (
  SELECT *,
    string_split(member_path, '/')[-1] AS source_file,
    CASE WHEN role = 'history' THEN 'Historical' ELSE 'To_be_Added' END AS source_type
  FROM bom_files
  WHERE ends_with(member_path, '.xlsx') AND NOT contains(member_path, '__MACOSX')
),
gated_members AS (
  SELECT *,
    (read_error IS NULL AND sheet_header IS NOT NULL) AS readable,
    coalesce(list_position(sheet_header, 'Component'), 0) AS cpos,
    coalesce(list_position(sheet_header, 'kmfg material'), 0) AS mpos,
    coalesce(list_position(sheet_header, 'Description / TITLE'), 0) AS dpos
  FROM kept_members
),
conforming AS (
  SELECT member_id, delivery_no, member_seq, source_type, source_file,
    CAST(cpos AS INTEGER) AS component_pos,
    CAST(mpos AS INTEGER) AS material_pos,
    CAST(CASE WHEN dpos > 0 THEN dpos END AS INTEGER) AS description_pos,
    dpos > 0 AS has_description
  FROM gated_members
  WHERE readable AND cpos > 0 AND mpos > 0
)"""

SCREENED_ROWS_CTE = (
    KEPT_MEMBERS_CTE
    + """,
raw_rows AS (
  SELECT DISTINCT l.member_id, l.row_no, m.delivery_no, m.member_seq, m.source_type,
    m.source_file, m.has_description,
    l.cells[m.component_pos] AS component_raw,
    l.cells[m.material_pos] AS material_raw,
    CASE WHEN m.has_description THEN l.cells[m.description_pos] END AS description_raw
  FROM bom_lines l JOIN conforming m USING (member_id)
),
screened AS (
  SELECT *,
    CASE WHEN """
    + missing_sql("component_raw")
    + """ THEN 'missing_component'
         WHEN """
    + missing_sql("material_raw")
    + """ THEN 'missing_material'
         WHEN has_description AND """
    + missing_sql("description_raw")
    + """ THEN 'missing_description'
    END AS drop_reason,
    CASE WHEN """
    + missing_sql("component_raw")
    + """ OR """
    + missing_sql("material_raw")
    + """ THEN false ELSE true END AS lean_kept
  FROM raw_rows
)"""
)

CLEAN_LINES_CTE = (
    SCREENED_ROWS_CTE
    + """,
clean_lines AS (
  SELECT member_id, row_no, delivery_no, member_seq, source_type, source_file,
    """
    + component_sql("component_raw")
    + """ AS component,
    """
    + strip_upper_sql("material_raw")
    + """ AS material,
    CASE WHEN has_description THEN description_raw ELSE '' END AS description
  FROM screened WHERE drop_reason IS NULL
),
clean_lines_lean AS (
  SELECT member_id, row_no, delivery_no, member_seq, source_type, source_file,
    """
    + component_sql("component_raw")
    + """ AS component,
    """
    + strip_upper_sql("material_raw")
    + """ AS material
  FROM screened WHERE lean_kept
)"""
)

WATCH_LIST_CTE = (
    """
watch_list AS (
  SELECT DISTINCT """
    + strip_upper_sql("CAST(item_id AS VARCHAR)")
    + """ AS item_id
  FROM watch_items WHERE NOT """
    + missing_sql("CAST(item_id AS VARCHAR)")
    + """
)"""
)

ARCHIVE_MEMBERS_SQL = (
    "WITH "
    + KEPT_MEMBERS_CTE
    + """
SELECT member_id, archive, delivery_no, member_seq, member_path, source_file, source_type
FROM kept_members"""
)

CONFORMING_FILES_SQL = (
    "WITH "
    + KEPT_MEMBERS_CTE
    + """
SELECT member_id, source_file, component_pos, material_pos, description_pos, has_description
FROM conforming"""
)

SKIPPED_FILES_SQL = (
    "WITH "
    + KEPT_MEMBERS_CTE
    + """
SELECT member_id, member_path, delivery_no,
  CASE WHEN readable THEN 'missing_columns' ELSE 'unreadable' END AS reason, read_error
FROM gated_members
WHERE NOT (readable AND cpos > 0 AND mpos > 0)"""
)

CLEAN_LINES_SQL = "WITH " + CLEAN_LINES_CTE + "\nSELECT * FROM clean_lines"

CLEAN_LINES_LEAN_SQL = "WITH " + CLEAN_LINES_CTE + "\nSELECT * FROM clean_lines_lean"

DROPPED_LINES_SQL = (
    "WITH "
    + SCREENED_ROWS_CTE
    + """
SELECT member_id, row_no, source_file, drop_reason AS reason
FROM screened WHERE drop_reason IS NOT NULL"""
)

COMPONENT_CODES_SQL = (
    "WITH "
    + SCREENED_ROWS_CTE
    + """
SELECT component_raw, """
    + component_sql("component_raw")
    + """ AS component, count(*) AS n_lines
FROM screened WHERE NOT """
    + missing_sql("component_raw")
    + """
GROUP BY component_raw"""
)

WATCH_LIST_SQL = "WITH " + WATCH_LIST_CTE + "\nSELECT item_id FROM watch_list"
