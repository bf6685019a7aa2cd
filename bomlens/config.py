"""Parameters of the screening, catalog and rules jobs, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction


def exact_fraction(value: float | str | Fraction) -> Fraction:
    """A threshold as an exact decimal fraction: 0.07 is 7/100, not the
    nearest double, so an item in 7 of 100 baskets passes 0.07."""
    if isinstance(value, Fraction):
        return value
    return Fraction(str(value))


@dataclass(frozen=True)
class BomConfig:
    """Header names, thresholds and caps of the BOM jobs."""

    component_header: str = "Component"
    material_header: str = "kmfg material"
    description_header: str = "Description / TITLE"
    # Pairs whose rounded support is below this are "Rare" (strict <).
    rarity_threshold: float = 0.035
    # Rules job: first members of the history archive, support, confidence.
    rules_max_files: int | None = 5
    rules_min_support: str = "0.07"
    rules_min_confidence: str = "0.5"
    # Catalog job: top-decile pruning quantile, mined files, support, confidence.
    catalog_quantile: float = 0.9
    catalog_top_files: int | None = 2
    catalog_min_support: str = "0.105"
    catalog_min_confidence: str = "0.8"
    # Row bound under which a side table is broadcast to every task.
    broadcast_max_rows: int = 100_000


DEFAULT_CONFIG = BomConfig()
