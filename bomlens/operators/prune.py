"""Catalog pruning: status items, top-decile cuts, top files and the item floor.

The catalog mines rules only over a pruned slice of the lines: lines whose
component, material and file are each in the top decile by line count,
then the files with most lines left, then items frequent enough on those
lines. Every cut is an aggregate plus a semi-join; the exact quantile is
read from a histogram of distinct count values, whose size is bounded by
the number of distinct counts, not by the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomlens.config import DEFAULT_CONFIG, BomConfig, exact_fraction
from bomlens.operators.classify import three_way_status
from bomlens.operators.ingest import HISTORICAL, gated_members, archive_members
from bomlens.operators.metrics import PAIR, pair_metrics, pair_summary
from bomlens.operators.ordering import with_global_rank

STATUS_ITEM = ["component", "material", "status"]
KEY_KINDS = ("component", "material", "source_file")


def pair_status(lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG) -> DataFrame:
    """The catalog's three-way status of every pair (New, Rare, Not Rare)."""
    return pair_status_from(pair_summary(lines), pair_metrics(lines), cfg)


def pair_status_from(
    summary: DataFrame, metrics: DataFrame, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Three-way status from already built pair tables (``pair_summary``
    and ``pair_metrics`` of the same lines)."""
    known = summary.select(*PAIR, (~F.col("in_history")).alias("is_new"))
    return known.join(metrics.select(*PAIR, "support"), PAIR).select(
        *PAIR,
        three_way_status(F.col("is_new"), F.col("support"), cfg.rarity_threshold).alias(
            "status"
        ),
    )


def status_items(
    lines: DataFrame, cfg: BomConfig = DEFAULT_CONFIG, status: DataFrame | None = None
) -> DataFrame:
    """Every line tagged with its pair's catalog status and the display
    item ``component__material__status``. ``status`` may be given when the
    pair status of these lines is already built."""
    status = pair_status(lines, cfg) if status is None else status
    return lines.join(status, PAIR).select(
        "member_id",
        "row_no",
        "source_file",
        *PAIR,
        "status",
        F.concat_ws("__", *STATUS_ITEM).alias("item"),
    )


def line_value_counts(lines: DataFrame) -> DataFrame:
    """Lines per component, per material and per file, in long form."""
    parts = [
        lines.groupBy(F.col(kind).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(F.lit(kind).alias("key_kind"), "key_value", "n_lines")
        for kind in KEY_KINDS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_histogram(value_counts: DataFrame) -> DataFrame:
    """``n_keys``: how many keys of each kind have each line count."""
    return value_counts.groupBy("key_kind", "n_lines").agg(F.count(F.lit(1)).alias("n_keys"))


def quantile_cuts(histogram: DataFrame, quantile: float = 0.9) -> DataFrame:
    """The exact, linearly interpolated ``quantile`` of line counts per kind,
    from their :func:`count_histogram`.

    For the k counts of a kind sorted ascending c[0..k-1], h = q * (k - 1)
    and cut = c[floor h] + (h - floor h) * (c[ceil h] - c[floor h]), worked
    out in whole numbers up to one last division. The histogram has a row per distinct count,
    so the window runs over at most a few thousand rows per kind, however
    many keys there are.
    """
    share = exact_fraction(quantile)
    upto = Window.partitionBy("key_kind").orderBy("n_lines").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = histogram.withColumn("_end", F.sum("n_keys").over(upto)).withColumn(
        "_start", F.col("_end") - F.col("n_keys")
    )
    pos = hist.groupBy("key_kind").agg(F.max("_end").alias("_k")).withColumn(
        "_h", F.lit(share.numerator) * (F.col("_k") - 1)
    )
    pos = pos.withColumn("_part", F.col("_h") % share.denominator)
    pos = pos.withColumn(
        "_lo", ((F.col("_h") - F.col("_part")) / share.denominator).cast("long")
    ).withColumn("_hi", F.col("_lo") + (F.col("_part") > 0).cast("long"))
    # c[i] is the count value whose run [start, end) holds position i.
    at = hist.join(F.broadcast(pos), "key_kind")
    picked = at.groupBy("key_kind", "_part").agg(
        F.min(F.when((F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("_end")), F.col("n_lines"))).alias("_c_lo"),
        F.min(F.when((F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("_end")), F.col("n_lines"))).alias("_c_hi"),
    )
    return picked.select(
        "key_kind",
        (
            (
                F.col("_c_lo") * share.denominator
                + F.col("_part") * (F.col("_c_hi") - F.col("_c_lo"))
            )
            / share.denominator
        ).alias("cut"),
    )


def decile_keys(
    value_counts: DataFrame, quantile: float = 0.9, histogram: DataFrame | None = None
) -> DataFrame:
    """Keys whose line count reaches the ``quantile`` cut of their kind;
    ties at the cut all stay, so more than a tenth of keys may pass. The
    ``histogram`` of the counts may be given if it is kept."""
    cuts = quantile_cuts(count_histogram(value_counts) if histogram is None else histogram, quantile)
    return (
        value_counts.join(F.broadcast(cuts), "key_kind")
        .filter(F.col("n_lines") >= F.col("cut"))
        .select("key_kind", "key_value", "n_lines", "cut")
    )


def top_decile_lines(items: DataFrame, keys: DataFrame) -> DataFrame:
    """Status-item lines whose component, material and file all passed
    their cut; the three cuts come from the unpruned lines."""
    out = items
    for kind in KEY_KINDS:
        kept = keys.filter(F.col("key_kind") == kind).select(F.col("key_value").alias(kind))
        out = out.join(kept, kind, "left_semi")
    return out.select("member_id", "row_no", "source_file", *STATUS_ITEM)


def top_files(pruned: DataFrame, n: int | None = 2) -> DataFrame:
    """The ``n`` files with most pruned lines, ties by file name; all
    files when ``n`` is None."""
    counts = pruned.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    order = [F.col("n_lines").desc(), F.col("source_file").asc()]
    if n is None:
        ranked = with_global_rank(counts, order, "file_rank")
    else:
        # At most n rows reach the window after the distributed top-n.
        ranked = counts.orderBy(*order).limit(n).withColumn(
            "file_rank", F.row_number().over(Window.orderBy(*order))
        )
    return ranked.select(F.col("file_rank").cast("int"), "source_file", "n_lines")


def frequent_item_lines(
    pruned: DataFrame, files: DataFrame, min_support: str = "0.105"
) -> DataFrame:
    """Pruned lines of the selected files whose status item is on at least
    ``min_support`` times F lines, F the number of files (exact decimal)."""
    share = exact_fraction(min_support)
    lines = pruned.join(files.select("source_file"), "source_file", "left_semi")
    n_files = files.agg(F.count(F.lit(1)).alias("_files"))
    keep = (
        lines.groupBy(*STATUS_ITEM)
        .agg(F.count(F.lit(1)).alias("_n_item"))
        .crossJoin(F.broadcast(n_files))
        .filter(F.col("_n_item") * share.denominator >= F.col("_files") * share.numerator)
        .select(*STATUS_ITEM)
    )
    return lines.join(keep, STATUS_ITEM, "left_semi").select(
        "member_id", "row_no", "source_file", *STATUS_ITEM
    )


def first_files(
    bom_files: DataFrame, n: int | None = 5, cfg: BomConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The first ``n`` members of the history archive in archive order,
    before any readability or header check; ``usable`` marks members that
    pass the header gate."""
    history = archive_members(bom_files).filter(F.col("source_type") == HISTORICAL)
    order = [F.col("member_seq").asc(), F.col("member_id").asc()]
    if n is None:
        ranked = with_global_rank(history, order, "slot")
    else:
        ranked = history.orderBy(*order).limit(n).withColumn(
            "slot", F.row_number().over(Window.orderBy(*order))
        )
    usable = gated_members(bom_files, cfg).select("member_id", F.col("conforming").alias("usable"))
    return ranked.join(usable, "member_id", "left").select(
        F.col("slot").cast("int"),
        "member_id",
        "member_path",
        F.coalesce(F.col("usable"), F.lit(False)).alias("usable"),
    )
