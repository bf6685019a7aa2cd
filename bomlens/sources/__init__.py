"""Sources: the landed BOM tables and the workbook decoder."""

from bomlens.sources.tables import (
    BOM_FILES_SCHEMA,
    BOM_LINES_SCHEMA,
    WATCH_ITEMS_SCHEMA,
    read_bom_files,
    read_bom_lines,
    read_table,
    read_watch_items,
)

__all__ = [
    "BOM_FILES_SCHEMA",
    "BOM_LINES_SCHEMA",
    "WATCH_ITEMS_SCHEMA",
    "read_bom_files",
    "read_bom_lines",
    "read_table",
    "read_watch_items",
]
