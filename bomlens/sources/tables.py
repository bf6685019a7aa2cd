"""Readers for the landed BOM tables, always with explicit schemas.

``bom_files`` holds one row per archive member, ``bom_lines`` one row per
spreadsheet row under the header, ``watch_items`` the hand-kept list of
critical components and ``landed_files`` delivered files in their raw bytes. A folder of tables holds ``<name>.parquet`` for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM_FILES_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("archive", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("delivery_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("member_seq", T.LongType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("sheet_header", T.ArrayType(T.StringType())),
        T.StructField("read_error", T.StringType()),
    ]
)

BOM_LINES_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

WATCH_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("remark", T.StringType()),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "bom_files": BOM_FILES_SCHEMA,
    "bom_lines": BOM_LINES_SCHEMA,
    "watch_items": WATCH_ITEMS_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one BOM table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_bom_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bom_files")


def read_bom_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bom_lines")


def read_watch_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_items")
