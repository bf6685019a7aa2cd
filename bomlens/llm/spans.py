"""Marked ranges of a text: code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``spans`` (structs with kind, start, end) as "kind:start:end", joined
    by commas, by start and then in the order of ``kinds``."""
    order = lambda s: F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"])
    ranked = F.sort_array(
        F.transform(
            F.filter(spans, lambda s: s["kind"].isin(*kinds)),
            lambda s: F.struct(s["start"], order(s).alias("order"), s["end"], s["kind"]),
        )
    )
    return F.array_join(
        F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
