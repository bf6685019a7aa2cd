"""Lines that the strict intake loses, won back with a best guess.

Two faults are repaired: headers that name the BOM columns in another way, and
cells that leave the material of a known component blank. Rarity is then judged
on what was really ordered, not on what was typed well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.functions.text import canonical_component, cell_at, is_missing, strip_upper
from bomlens.operators.ingest import gated_members, screened_rows

#: Headers of the material column in order of preference, stripped and upper-cased.
MATERIAL_HEADERS = ("KMFG MATERIAL", "MATERIAL")
COMPONENT_HEADER = "COMPONENT"


def _loose_position(name: str) -> Column:
    """The first column whose header is ``name`` but for case and blanks."""
    found = F.array_position(F.transform("sheet_header", strip_upper), F.lit(name)).cast("int")
    return F.when(found > 0, found)


def lines_under_other_headers(
    bom_files: DataFrame, bom_lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Complete lines of readable workbooks whose headers the strict rule
    refuses, read under the headers that match loosely."""
    members = (
        gated_members(bom_files, cfg)
        .where("readable and not conforming")
        .select(
            "member_id",
            "source_file",
            _loose_position(COMPONENT_HEADER).alias("component_pos"),
            F.coalesce(*[_loose_position(name) for name in MATERIAL_HEADERS]).alias("material_pos"),
        )
        .where("component_pos is not null and material_pos is not null")
    )
    cells = bom_lines.join(members, "member_id").select(
        "member_id",
        "row_no",
        "source_file",
        cell_at(F.col("cells"), F.col("component_pos")).alias("component"),
        cell_at(F.col("cells"), F.col("material_pos")).alias("material"),
    )
    complete = cells.distinct().where(~is_missing(F.col("component")) & ~is_missing(F.col("material")))
    return complete.select(
        "member_id",
        "row_no",
        "source_file",
        F.lit("header").alias("repair"),
        canonical_component(F.col("component")).alias("component"),
        strip_upper(F.col("material")).alias("material"),
        F.lit(None).cast("double").alias("confidence"),
    )


def lines_with_usual_material(
    bom_files: DataFrame, bom_lines: DataFrame, metrics: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Lines with a component but no material, given the material that most
    files have for the component, with that pair's confidence. Both are null for
    a component without any known material."""
    usual = (
        metrics.where("material != ''")
        .groupBy("component")
        .agg(F.min(F.struct(-F.col("file_occurrence"), "material", "confidence")).alias("usual"))
        .select("component", "usual.material", "usual.confidence")
    )
    blank = screened_rows(bom_files, bom_lines, "lean", cfg).where("drop_reason = 'missing_material'")
    return blank.withColumn("component", canonical_component(F.col("component_raw"))).join(
        usual, "component", "left"
    ).select(
        "member_id", "row_no", "source_file", F.lit("material").alias("repair"), "component", "material", "confidence"
    )


def recovered_lines(
    bom_files: DataFrame, bom_lines: DataFrame, metrics: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """All lines won back, with the ``repair`` that each needed. None of them is
    a clean line. ``metrics`` are the pair metrics of the clean lines."""
    return lines_under_other_headers(bom_files, bom_lines, cfg).unionByName(
        lines_with_usual_material(bom_files, bom_lines, metrics, cfg)
    )
