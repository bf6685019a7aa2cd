"""From files as delivered to BOM lines and the watch list.

``landed_files`` holds each delivered file in its raw bytes: ZIP archives of
workbooks (role ``history`` or ``inbox``) and single workbooks with the
critical-component list (role ``watch_list``). The archives are decoded once
into the shape of the landed member and sheet-row tables, and from there on
the ordinary ingest steps apply. Damaged archives and workbooks are listed
with the reason; they give no lines and never end the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.functions.text import cell_at
from bomlens.operators import ingest
from bomlens.plans.common import materialize
from bomlens.plans.store import Workspace, write_table
from bomlens.sources.tables import read_table
from bomlens.sources.workbooks import archive_members, decode_workbooks
from bomlens.sources.zip_folder import RANGE_BYTES, read_members

WATCH_LIST_HEADER = "ItemID"
#: Which archive members are workbooks.
WORKBOOKS = {"suffix": ".xlsx", "without": "__MACOSX"}


def _decoded(members: DataFrame, roles: DataFrame, key: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(bom_files, bom_lines, unreadable archives) of archive members.

    ``roles`` has the role of each archive. ``member_id`` is the pair of
    ``key`` and member_no, the member's place in the archive directory.
    """
    members = materialize(members)
    rows = materialize(decode_workbooks(members.where("member_seq > 0")))
    member_id = F.struct(key, F.col("member_seq").cast("int").alias("member_no"))
    bom_files = (
        rows.where("row_no = 0")
        .join(roles, "archive")
        .select(
            member_id.alias("member_id"),
            "role",
            F.lit(None).cast("int").alias("delivery_no"),
            "member_seq",
            "member_path",
            F.col("cells").alias("sheet_header"),
            "read_error",
        )
    )
    bom_lines = rows.where("row_no > 0").select(member_id.alias("member_id"), "row_no", "cells")
    return bom_files, bom_lines, members.where("member_seq = 0").select(key, "read_error")


def decoded_archives(landed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(bom_files, bom_lines, unreadable archives) of the landed archives.

    ``member_id`` is the pair (file_id, member_no), member_no being the
    member's place in the archive directory.
    """
    archives = landed.where(F.col("role").isin("history", "inbox")).withColumn(
        "archive", F.col("file_id").cast("string")
    )
    members = archive_members(archives, **WORKBOOKS)
    return _decoded(members, archives.select("archive", "role"), F.col("archive").cast("long").alias("file_id"))


def decoded_folder(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The same for the ZIP files in the subfolders ``history`` and ``inbox``
    of ``path``, each read by as many tasks as it has ranges of
    ``range_bytes``. ``member_id`` is the pair (archive, member_no), archive
    being the file's path within ``path``."""
    role = F.substring_index("archive", "/", 1)
    members = materialize(
        read_members(spark, path, **WORKBOOKS, range_bytes=range_bytes).where(role.isin("history", "inbox"))
    )
    roles = members.select("archive", role.alias("role")).distinct()
    return _decoded(members, roles, F.col("archive"))


def _ingest(
    decoded: tuple[DataFrame, DataFrame, DataFrame], ws: Workspace, cfg: BomConfig
) -> DataFrame:
    bom_files, bom_lines, unreadable = decoded
    write_table(unreadable, ws.path("skipped_archives"))
    write_table(ingest.skipped_files(bom_files, cfg), ws.path("skipped_files"))
    screened = materialize(ingest.screened_rows(bom_files, bom_lines, "full", cfg))
    write_table(ingest.quarantined_rows(screened), ws.path("dropped_lines"))
    lines = ingest.normalised_lines(screened, "full").select(
        "member_id.*", "row_no", "source_type", "source_file", "component", "material", "description"
    )
    write_table(lines, ws.path("lines"))
    return lines.sparkSession.read.schema(lines.schema).parquet(ws.path("lines"))


def ingest_landed(landed: DataFrame, ws: Workspace, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the tables ``lines``, ``skipped_archives``, ``skipped_files`` and
    ``dropped_lines`` of all landed archives; return the lines."""
    return _ingest(decoded_archives(landed), ws, cfg)


def ingest_folder(
    spark: SparkSession,
    path: str,
    ws: Workspace,
    cfg: BomConfig = DEFAULT_CONFIG,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """The tables of :func:`ingest_landed` for archives that lie as files
    under ``path/history`` and ``path/inbox``."""
    return _ingest(decoded_folder(spark, path, range_bytes), ws, cfg)


def watch_list_of(landed: DataFrame, header: str = WATCH_LIST_HEADER) -> DataFrame:
    """The normalised ids under ``header`` in all landed watch-list workbooks.
    A workbook that cannot be read or lacks the column gives none."""
    workbooks = landed.where("role = 'watch_list'").select(
        F.col("file_id").cast("string").alias("archive"),
        F.lit(1).cast("long").alias("member_seq"),
        F.col("file_path").alias("member_path"),
        "content",
        F.lit(None).cast("string").alias("read_error"),
    )
    rows = materialize(decode_workbooks(workbooks))
    columns = rows.where("row_no = 0").select(
        "archive", F.array_position("cells", F.lit(header)).cast("int").alias("position")
    )
    items = rows.where("row_no > 0").join(columns.where("position > 0"), "archive")
    return ingest.watch_list(items.select(cell_at(F.col("cells"), F.col("position")).alias("item_id")))


def zip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The BOM lines of a folder's delivered ZIP archives."""
    return ingest_landed(read_table(spark, tables_dir, "landed_files"), Workspace.fresh(spark, "landing"))


def watch_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The critical-component ids of a folder's delivered workbooks."""
    return watch_list_of(read_table(spark, tables_dir, "landed_files"))
