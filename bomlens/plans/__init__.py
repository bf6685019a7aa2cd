"""Queries over a folder of landed BOM tables: each takes
``(spark, tables_dir)`` and returns a DataFrame."""
