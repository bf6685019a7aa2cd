"""Reference SQL (DuckDB dialect) for baskets, pruning and one-to-one rules."""

from __future__ import annotations

from collections.abc import Sequence

from bomlens.config import DEFAULT_CONFIG, exact_fraction
from bomlens.operators.reports_sql import REPORTS_CTE


def _lt(a: str, b: str, cols: Sequence[str]) -> str:
    """Lexicographic a < b over the item columns."""
    terms = []
    for i, c in enumerate(cols):
        eq = " AND ".join(f"{a}.{p} = {b}.{p}" for p in cols[:i])
        terms.append(f"({eq + ' AND ' if eq else ''}{a}.{c} < {b}.{c})")
    return "(" + " OR ".join(terms) + ")"


def rules_ctes(source: str, cols: Sequence[str], support: str, confidence: str, tag: str) -> str:
    """CTEs ``{tag}_rules`` (and the counts behind them) of one-to-one
    rules over the baskets of the lines in ``source``."""
    s, c = exact_fraction(support), exact_fraction(confidence)
    items = ", ".join(cols)
    on = " AND ".join(f"x.{k} = d.a_{k}" for k in cols)
    on_c = " AND ".join(f"y.{k} = d.b_{k}" for k in cols)
    return f"""
{tag}_inc AS (SELECT DISTINCT source_file, {items} FROM {source}),
{tag}_nb AS (SELECT count(DISTINCT source_file) AS n_baskets FROM {tag}_inc),
{tag}_items AS (
  SELECT {items}, count(*) AS basket_count FROM {tag}_inc GROUP BY {items}
),
{tag}_freq_items AS (
  SELECT i.*, n.n_baskets FROM {tag}_items i, {tag}_nb n
  WHERE i.basket_count * {s.denominator} >= n.n_baskets * {s.numerator}
),
{tag}_kept AS (SELECT * FROM {tag}_inc SEMI JOIN {tag}_freq_items USING ({items})),
{tag}_pairs AS (
  SELECT {", ".join(f"a.{k} AS a_{k}" for k in cols)}, {", ".join(f"b.{k} AS b_{k}" for k in cols)},
    count(*) AS basket_count
  FROM {tag}_kept a JOIN {tag}_kept b ON a.source_file = b.source_file AND {_lt("a", "b", cols)}
  GROUP BY ALL
),
{tag}_freq_pairs AS (
  SELECT p.*, n.n_baskets FROM {tag}_pairs p, {tag}_nb n
  WHERE p.basket_count * {s.denominator} >= n.n_baskets * {s.numerator}
),
{tag}_dirs AS (
  SELECT {", ".join(f"a_{k}" for k in cols)}, {", ".join(f"b_{k}" for k in cols)}, basket_count, n_baskets
  FROM {tag}_freq_pairs
  UNION ALL
  SELECT {", ".join(f"b_{k} AS a_{k}" for k in cols)}, {", ".join(f"a_{k} AS b_{k}" for k in cols)},
    basket_count, n_baskets
  FROM {tag}_freq_pairs
),
{tag}_rules AS (
  SELECT {", ".join(f"d.a_{k} AS antecedent_{k}" for k in cols)},
    {", ".join(f"d.b_{k} AS consequent_{k}" for k in cols)},
    d.basket_count / d.n_baskets AS support,
    d.basket_count / x.basket_count AS confidence,
    (d.basket_count / x.basket_count) * d.n_baskets / y.basket_count AS lift
  FROM {tag}_dirs d JOIN {tag}_items x ON {on} JOIN {tag}_items y ON {on_c}
  WHERE d.basket_count * {c.denominator} >= x.basket_count * {c.numerator}
)"""


_PAIR = ("component", "material")
_STATUS = ("component", "material", "status")
_Q = exact_fraction(DEFAULT_CONFIG.catalog_quantile)
_CAT_SUPPORT = exact_fraction(DEFAULT_CONFIG.catalog_min_support)

MINING_CTE = (
    REPORTS_CTE
    + """,
hist_lean AS (SELECT * FROM clean_lines_lean WHERE source_type = 'Historical'),"""
    + rules_ctes("hist_lean", _PAIR, "0.07", "0.5", "h")
    + """,
pair_status AS (
  SELECT m.component, m.material,
    CASE WHEN hp.component IS NULL THEN 'New'
         WHEN m.support < CAST(0.035 AS DOUBLE) THEN 'Rare' ELSE 'Not Rare' END AS status
  FROM pair_metrics m LEFT JOIN history_pairs hp USING (component, material)
),
status_items AS (
  SELECT l.member_id, l.row_no, l.source_file, l.component, l.material, s.status,
    l.component || '__' || l.material || '__' || s.status AS item
  FROM clean_lines l JOIN pair_status s USING (component, material)
),
line_value_counts AS (
  SELECT 'component' AS key_kind, component AS key_value, count(*) AS n_lines
  FROM clean_lines GROUP BY component
  UNION ALL
  SELECT 'material', material, count(*) FROM clean_lines GROUP BY material
  UNION ALL
  SELECT 'source_file', source_file, count(*) FROM clean_lines GROUP BY source_file
),
ranked_counts AS (
  SELECT key_kind, n_lines,
    row_number() OVER (PARTITION BY key_kind ORDER BY n_lines) - 1 AS i,
    count(*) OVER (PARTITION BY key_kind) AS k
  FROM line_value_counts
),
cut_pos AS (
  SELECT DISTINCT key_kind, """
    + str(_Q.numerator)
    + """ * (k - 1) AS h, """
    + str(_Q.denominator)
    + """ AS parts FROM ranked_counts
),
cuts AS (
  SELECT p.key_kind,
    (lo.n_lines * (p.parts - p.h % p.parts) + hi.n_lines * (p.h % p.parts)) / p.parts AS cut
  FROM cut_pos p
  JOIN ranked_counts lo ON lo.key_kind = p.key_kind AND lo.i = p.h // p.parts
  JOIN ranked_counts hi ON hi.key_kind = p.key_kind AND hi.i = (p.h + p.parts - 1) // p.parts
),
decile_keys AS (
  SELECT v.key_kind, v.key_value, v.n_lines, c.cut
  FROM line_value_counts v JOIN cuts c USING (key_kind) WHERE v.n_lines >= c.cut
),
top_decile_lines AS (
  SELECT member_id, row_no, source_file, component, material, status FROM status_items s
  WHERE component IN (SELECT key_value FROM decile_keys WHERE key_kind = 'component')
    AND material IN (SELECT key_value FROM decile_keys WHERE key_kind = 'material')
    AND source_file IN (SELECT key_value FROM decile_keys WHERE key_kind = 'source_file')
),
top_files AS (
  SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, source_file) AS INTEGER) AS file_rank,
    source_file, n_lines
  FROM (SELECT source_file, count(*) AS n_lines FROM top_decile_lines GROUP BY source_file)
  QUALIFY file_rank <= """
    + str(DEFAULT_CONFIG.catalog_top_files)
    + """
),
mined_candidates AS (
  SELECT * FROM top_decile_lines WHERE source_file IN (SELECT source_file FROM top_files)
),
frequent_item_lines AS (
  SELECT m.* FROM mined_candidates m
  JOIN (SELECT component, material, status, count(*) AS n_item FROM mined_candidates GROUP BY ALL) c
    USING (component, material, status)
  WHERE c.n_item * """
    + str(_CAT_SUPPORT.denominator)
    + """ >= (SELECT count(*) FROM top_files) * """
    + str(_CAT_SUPPORT.numerator)
    + """
),"""
    + rules_ctes(
        "frequent_item_lines",
        _STATUS,
        DEFAULT_CONFIG.catalog_min_support,
        DEFAULT_CONFIG.catalog_min_confidence,
        "s",
    )
    + """,
first_files AS (
  SELECT CAST(row_number() OVER (ORDER BY k.member_seq, k.member_id) AS INTEGER) AS slot,
    k.member_id, k.member_path,
    coalesce(k.readable AND k.cpos > 0 AND k.mpos > 0, false) AS usable
  FROM gated_members k WHERE k.source_type = 'Historical'
  QUALIFY slot <= """
    + str(DEFAULT_CONFIG.rules_max_files)
    + """
),
rules_lean AS (
  SELECT * FROM clean_lines_lean WHERE member_id IN (SELECT member_id FROM first_files)
),"""
    + rules_ctes("rules_lean", _PAIR, DEFAULT_CONFIG.rules_min_support, DEFAULT_CONFIG.rules_min_confidence, "r")
)


def _over_mining(select: str) -> str:
    return "WITH " + MINING_CTE + "\n" + select


BASKETS_SQL = _over_mining(
    """SELECT source_file,
  list_sort(list({'component': component, 'material': material})) AS items,
  CAST(count(*) AS INTEGER) AS n_items
FROM h_inc GROUP BY source_file"""
)
ITEM_INCIDENCE_SQL = _over_mining("SELECT source_file, component, material FROM h_inc")
FREQUENT_ITEMS_SQL = _over_mining(
    """SELECT component, material, basket_count, basket_count / n_baskets AS support
FROM h_freq_items"""
)
FREQUENT_PAIRS_SQL = _over_mining(
    """SELECT a_component, a_material, b_component, b_material, basket_count,
  basket_count / n_baskets AS support
FROM h_freq_pairs"""
)
PAIR_RULES_SQL = _over_mining("SELECT * FROM h_rules")
HISTORICAL_RULES_SQL = _over_mining(
    """SELECT antecedent_component AS component, consequent_material AS material,
  support, confidence, lift
FROM h_rules"""
)
STATUS_ITEMS_SQL = _over_mining("SELECT * FROM status_items")
LINE_VALUE_COUNTS_SQL = _over_mining("SELECT * FROM line_value_counts")
DECILE_KEYS_SQL = _over_mining("SELECT * FROM decile_keys")
TOP_DECILE_LINES_SQL = _over_mining("SELECT * FROM top_decile_lines")
TOP_FILES_SQL = _over_mining("SELECT * FROM top_files")
FREQUENT_ITEM_LINES_SQL = _over_mining("SELECT * FROM frequent_item_lines")
STATUS_RULES_SQL = _over_mining(
    """SELECT antecedent_component AS component, consequent_material AS material,
  consequent_status AS status, support, confidence, lift
FROM s_rules"""
)
FIRST_FILES_SQL = _over_mining("SELECT * FROM first_files")
RULES_RUN_SQL = _over_mining(
    """SELECT antecedent_component AS component, consequent_material AS material,
  support, confidence, lift
FROM r_rules"""
)
CATALOG_RULES_ALL_FILES_SQL = (
    "WITH "
    + MINING_CTE
    + f""",
all_item_lines AS (
  SELECT t.* FROM top_decile_lines t
  JOIN (SELECT component, material, status, count(*) AS n_item FROM top_decile_lines GROUP BY ALL) c
    USING (component, material, status)
  WHERE c.n_item * {_CAT_SUPPORT.denominator}
    >= (SELECT count(DISTINCT source_file) FROM top_decile_lines) * {_CAT_SUPPORT.numerator}
),"""
    + rules_ctes(
        "all_item_lines",
        _STATUS,
        DEFAULT_CONFIG.catalog_min_support,
        DEFAULT_CONFIG.catalog_min_confidence,
        "u",
    )
    + """
SELECT antecedent_component AS component, consequent_material AS material,
  consequent_status AS status, support, confidence, lift
FROM u_rules"""
)
