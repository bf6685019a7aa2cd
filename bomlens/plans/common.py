"""Loading the BOM tables of a folder once per query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bomlens.config import DEFAULT_CONFIG, BomConfig
from bomlens.operators import ingest
from bomlens.operators.sizing import enough_partitions
from bomlens.sources.tables import read_bom_files, read_bom_lines, read_watch_items
from bomlens.staging import materialize


@dataclass(frozen=True)
class BomTables:
    """The three landed tables of one folder."""

    bom_files: DataFrame
    bom_lines: DataFrame
    watch_items: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "BomTables":
        bom_lines = read_bom_lines(spark, tables_dir)
        enough_partitions(bom_lines)
        return cls(
            read_bom_files(spark, tables_dir),
            bom_lines,
            read_watch_items(spark, tables_dir),
        )

    def clean_lines(self, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
        return ingest.clean_lines(self.bom_files, self.bom_lines, cfg)

    def clean_lines_lean(self, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
        return ingest.clean_lines_lean(self.bom_files, self.bom_lines, cfg)

    def landed_lines(self, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
        """Full-mode clean lines written once, for plans that read them in
        several branches (metrics, reports): the sheet rows are scanned,
        joined and de-duplicated once instead of once per branch."""
        return materialize(self.clean_lines(cfg))

    def landed_lines_lean(self, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
        """Lean-mode clean lines written once (see ``landed_lines``)."""
        return materialize(self.clean_lines_lean(cfg))

    def watch_list(self) -> DataFrame:
        return ingest.watch_list(self.watch_items)
