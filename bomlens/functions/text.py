"""Column expressions for cleaning spreadsheet cell texts.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
own functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a spreadsheet reader treats as a missing value, besides
# a null cell. They match the whole cell text exactly, case included.
MISSING_TEXTS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The Unicode white-space set removed from both ends of a key:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE: str = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A canonical component code: "KM" and the Unicode decimal digits after it.
COMPONENT_CODE_PATTERN: str = r"KM\p{Nd}+"


def is_missing(cell: Column) -> Column:
    """True when a cell is null or holds one of the missing-value texts."""
    return cell.isNull() | cell.isin(*MISSING_TEXTS)


def cell_at(cells: Column, position: Column) -> Column:
    """The 1-based cell of a row, or null when the row is shorter or the
    column is absent (``position`` null)."""
    return F.when(position.isNotNull(), F.try_element_at(cells, position))


def strip_upper(text: Column) -> Column:
    """Strip the white-space set from both ends and upper-case the text."""
    return F.upper(F.btrim(text, F.lit(WHITESPACE)))


def canonical_component(raw: Column, pattern: str = COMPONENT_CODE_PATTERN) -> Column:
    """Canonical component code of a raw cell text.

    The first match of ``pattern`` anywhere in the raw text (case-sensitive,
    before any stripping), else the text before the first ``/``; then
    stripped and upper-cased. Applying it twice can change a code
    (``km1g01/a`` gives ``KM1G01``, which gives ``KM1``), so keys are
    normalised once, at ingest.
    """
    code = F.coalesce(F.regexp_substr(raw, F.lit(pattern)), F.substring_index(raw, "/", 1))
    return strip_upper(code)


def base_name(path: Column) -> Column:
    """The part of a path after its last ``/`` (the whole path without one)."""
    return F.substring_index(path, "/", -1)


def round5(x: Column) -> Column:
    """Round a double to 5 decimals, halves to even, on the double value."""
    return F.rint(x * F.lit(100000.0)) / F.lit(100000.0)
