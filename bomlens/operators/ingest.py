"""Ingest: from archive members and their sheet rows to clean BOM lines.

The steps follow the life of a delivery:

1. ``archive_members`` keeps the members that count as BOM workbooks.
2. ``conforming_files`` is the header gate; ``skipped_files`` sets the
   rest aside with a reason.
3. ``screened_rows`` joins the sheet rows of conforming members, picks the
   three BOM cells by header position, collapses landing copies and marks
   why a row would be dropped.
4. ``clean_lines`` (full mode, descriptions required where the file has
   the column) and ``clean_lines_lean`` (descriptions never read) keep the
   rows that pass and normalise the keys exactly once; ``dropped_lines``
   is the quarantine of full mode.

Only the three cells a job needs leave the row arrays, so the shuffle that
collapses copies carries a few short strings per row, not the whole sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.functions.text import (
    base_name,
    canonical_component,
    cell_at,
    is_missing,
    strip_upper,
)

HISTORICAL = "Historical"
INCOMING = "To_be_Added"

LINE_COLUMNS = [
    "member_id",
    "row_no",
    "delivery_no",
    "member_seq",
    "source_type",
    "source_file",
    "component",
    "material",
    "description",
]
LEAN_LINE_COLUMNS = [c for c in LINE_COLUMNS if c != "description"]


def _kept_members(bom_files: DataFrame) -> DataFrame:
    """Members named like a BOM workbook, with file name and source type."""
    path = F.col("member_path")
    return bom_files.filter(path.endswith(".xlsx") & ~path.contains("__MACOSX")).select(
        "*",
        base_name(path).alias("source_file"),
        F.when(F.col("role") == "history", F.lit(HISTORICAL))
        .otherwise(F.lit(INCOMING))
        .alias("source_type"),
    )


def archive_members(bom_files: DataFrame) -> DataFrame:
    """Members that count as BOM workbooks: the path ends in ``.xlsx``
    (case matters) and holds no ``__MACOSX``. Archive order is ascending
    (delivery_no, member_seq)."""
    return _kept_members(bom_files).select(
        "member_id",
        "archive",
        "delivery_no",
        "member_seq",
        "member_path",
        "source_file",
        "source_type",
    )


def gated_members(bom_files: DataFrame, cfg: BomConfig) -> DataFrame:
    """Kept members with the header positions and a conforming flag."""
    header = F.col("sheet_header")

    def position(name: str):
        return F.array_position(header, F.lit(name)).cast("int")

    readable = F.col("read_error").isNull() & header.isNotNull()
    component_pos = position(cfg.component_header)
    material_pos = position(cfg.material_header)
    description_pos = position(cfg.description_header)
    conforming = F.coalesce(readable & (component_pos > 0) & (material_pos > 0), F.lit(False))
    return _kept_members(bom_files).select(
        "*",
        readable.alias("readable"),
        conforming.alias("conforming"),
        F.when(conforming, component_pos).alias("component_pos"),
        F.when(conforming, material_pos).alias("material_pos"),
        F.when(conforming & (description_pos > 0), description_pos).alias("description_pos"),
    ).withColumn("has_description", F.col("description_pos").isNotNull())


def conforming_files(bom_files: DataFrame, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readable kept members whose first-sheet header holds both required
    names exactly, with the 1-based positions of the BOM columns."""
    return (
        gated_members(bom_files, cfg)
        .filter("conforming")
        .select(
            "member_id",
            "source_file",
            "component_pos",
            "material_pos",
            "description_pos",
            "has_description",
        )
    )


def skipped_files(bom_files: DataFrame, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept members that yield no lines: unreadable, or a required header
    name is missing."""
    return (
        gated_members(bom_files, cfg)
        .filter(~F.col("conforming"))
        .select(
            "member_id",
            "member_path",
            "delivery_no",
            F.when(F.coalesce(F.col("readable"), F.lit(False)), F.lit("missing_columns"))
            .otherwise(F.lit("unreadable"))
            .alias("reason"),
            "read_error",
        )
    )


def screened_rows(
    bom_files: DataFrame,
    bom_lines: DataFrame,
    mode: str = "full",
    cfg: BomConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Every row of a conforming member once, with its raw BOM cells and
    ``drop_reason`` (null when the row is kept).

    ``mode="full"`` drops a row whose description is missing when its file
    has the description column; ``mode="lean"`` never reads descriptions.
    """
    if mode not in ("full", "lean"):
        raise ValueError(f"mode must be 'full' or 'lean', not {mode!r}")
    members = (
        gated_members(bom_files, cfg)
        .filter("conforming")
        .select(
            "member_id",
            "delivery_no",
            "member_seq",
            "source_type",
            "source_file",
            "component_pos",
            "material_pos",
            "description_pos",
            "has_description",
        )
    )
    cells = F.col("cells")
    raw = bom_lines.join(members, "member_id").select(
        "member_id",
        "row_no",
        "delivery_no",
        "member_seq",
        "source_type",
        "source_file",
        "has_description",
        cell_at(cells, F.col("component_pos")).alias("component_raw"),
        cell_at(cells, F.col("material_pos")).alias("material_raw"),
        *(
            [cell_at(cells, F.col("description_pos")).alias("description_raw")]
            if mode == "full"
            else []
        ),
    )
    # Landing copies are equal in every column, so a hash distinct over the
    # projected cells keeps one row per (member_id, row_no) with a plain
    # hash aggregate (no sort, no string buffers).
    rows = raw.distinct()
    reason = F.when(is_missing(F.col("component_raw")), F.lit("missing_component")).when(
        is_missing(F.col("material_raw")), F.lit("missing_material")
    )
    if mode == "full":
        reason = reason.when(
            F.col("has_description") & is_missing(F.col("description_raw")),
            F.lit("missing_description"),
        )
    return rows.withColumn("drop_reason", reason)


def normalised_lines(rows: DataFrame, mode: str = "full") -> DataFrame:
    """The kept rows of ``screened_rows`` with their keys normalised."""
    return _normalised(rows.filter(F.col("drop_reason").isNull()), mode)


def lines_of_both_modes(
    bom_files: DataFrame, bom_lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The full-mode lines (``in_full``) and those that only lean mode keeps,
    since their description is missing. For jobs that need both: the sheet
    rows are screened once. Lines of lean mode that differ only in their
    description stay apart."""
    in_full = F.col("drop_reason").isNull()
    rows = screened_rows(bom_files, bom_lines, "full", cfg)
    kept = rows.filter(in_full | (F.col("drop_reason") == "missing_description"))
    return _normalised(kept, "full", in_full.alias("in_full"))


def _normalised(rows: DataFrame, mode: str, *more: Column) -> DataFrame:
    extra = (
        [
            F.when(F.col("has_description"), F.col("description_raw"))
            .otherwise(F.lit(""))
            .alias("description")
        ]
        if mode == "full"
        else []
    )
    return rows.select(
        "member_id",
        "row_no",
        "delivery_no",
        "member_seq",
        "source_type",
        "source_file",
        canonical_component(F.col("component_raw")).alias("component"),
        strip_upper(F.col("material_raw")).alias("material"),
        *extra,
        *more,
    )


def clean_lines(
    bom_files: DataFrame, bom_lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Full-mode BOM lines with normalised keys: the line set behind every
    screening metric and report."""
    return normalised_lines(screened_rows(bom_files, bom_lines, "full", cfg), "full")


def clean_lines_lean(
    bom_files: DataFrame, bom_lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Lean-mode BOM lines (descriptions never read): the line set behind
    rule mining."""
    return normalised_lines(screened_rows(bom_files, bom_lines, "lean", cfg), "lean")


def dropped_lines(
    bom_files: DataFrame, bom_lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Quarantine of the rows full mode drops, with the first reason."""
    gaps = rows_with_gaps(bom_files, bom_lines, cfg)
    return quarantined_rows(screened_rows(bom_files, gaps, "full", cfg))


def rows_with_gaps(
    bom_files: DataFrame, bom_lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The sheet rows that may be dropped: a cell is missing at a position
    where some file has a BOM column. All others are kept whatever their file,
    so they need not be shuffled to meet it."""
    columns = F.array("component_pos", "material_pos", "description_pos")
    used = gated_members(bom_files, cfg).select(F.explode(columns).alias("position")).distinct()
    # A few numbers: at most as many as the widest sheet has columns.
    positions = [r["position"] for r in used.filter("position is not null").collect()]
    gap = F.exists(
        F.array(*map(F.lit, positions)).cast("array<int>"),
        lambda position: is_missing(F.try_element_at("cells", position)),
    )
    return bom_lines.filter(gap)


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """The dropped rows of ``screened_rows`` with their reason."""
    return rows.filter(F.col("drop_reason").isNotNull()).select(
        "member_id", "row_no", "source_file", F.col("drop_reason").alias("reason")
    )


def component_codes(
    bom_files: DataFrame, bom_lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Audit of the component rule: each raw component text of a
    conforming member with its canonical code and row count."""
    rows = screened_rows(bom_files, bom_lines, "lean", cfg)
    return (
        rows.filter(~is_missing(F.col("component_raw")))
        .groupBy("component_raw")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(
            "component_raw",
            canonical_component(F.col("component_raw")).alias("component"),
            "n_lines",
        )
    )


def watch_list(watch_items: DataFrame) -> DataFrame:
    """Normalised critical-component ids: missing texts dropped, stripped,
    upper-cased, repeats collapsed. No component-code rule is applied."""
    item = F.col("item_id").cast("string")
    return (
        watch_items.filter(~is_missing(item))
        .select(strip_upper(item).alias("item_id"))
        .distinct()
    )
