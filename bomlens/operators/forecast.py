"""Forecast of how many BOM files of the next delivery use each component.

Two simple predictors are blended: the component's mean count over earlier
deliveries, which follows recent use but is noisy, and its share of the
initial history's files times the usual size of a delivery, which is steady
but old. The blend's weight is the one that would have predicted each earlier
delivery best from the others, by least squares over all components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_forecast(lines: DataFrame) -> DataFrame:
    """(component, predicted_files, actual_files, mean_files) for the last
    delivery; ``mean_files`` is the plain mean over earlier deliveries.

    One row per component used before the last delivery. Only the actual
    count reads lines of that delivery. With fewer than two deliveries after
    the initial history there is nothing to learn from, and no row.
    """
    last = lines.agg(F.max("delivery_no")).first()[0]
    if last is None or last < 2:
        last = 0  # no delivery lies before it, so no row is left below
    n_past = max(last - 1, 1)
    is_past = F.col("delivery_no").between(1, last - 1)
    size = (
        lines.filter(F.col("delivery_no") < last)
        .select("delivery_no", "source_file")
        .distinct()
        .agg(
            F.count_if(F.col("delivery_no") == 0).alias("history_size"),
            (F.count_if(is_past) / n_past).alias("usual_size"),
        )
    )
    counts = (
        lines.select("component", "delivery_no", "source_file")
        .distinct()
        .groupBy("component", "delivery_no")
        .agg(F.count("*").alias("n"))
    )
    past = F.when(is_past, F.col("n")).otherwise(0)
    uses = (
        counts.groupBy("component")
        .agg(
            F.sum(F.when(F.col("delivery_no") == 0, F.col("n")).otherwise(0)).alias("history"),
            F.sum(past).alias("total"),
            F.sum(past * past).alias("squares"),
            F.sum(F.when(F.col("delivery_no") == last, F.col("n")).otherwise(0)).alias("actual_files"),
            F.min("delivery_no").alias("first"),
        )
        .filter(F.col("first") < last)
        .crossJoin(F.broadcast(size))
        .withColumn(
            "steady",
            F.coalesce(F.try_divide(F.col("history") * F.col("usual_size"), "history_size"), F.lit(0.0)),
        )
    )
    mean = F.col("total") / n_past
    weight = uses.agg(_weight_of_mean(n_past).alias("weight"))
    return uses.crossJoin(F.broadcast(weight)).select(
        "component",
        (F.col("weight") * mean + (1 - F.col("weight")) * F.col("steady")).alias("predicted_files"),
        "actual_files",
        mean.alias("mean_files"),
    )


def _weight_of_mean(n_past: int) -> F.Column:
    """The least-squares weight of the mean against the steady predictor.

    For a component with counts y over the earlier deliveries, m the mean of
    the other deliveries and h the steady prediction, it minimises the sum of
    (y - w m - (1 - w) h)^2; the sums follow from the totals and squares of y.
    A single earlier delivery cannot be predicted from others: half and half.
    """
    if n_past < 2:
        return F.lit(0.5)
    total, squares, steady = (F.col(c).cast("double") for c in ("total", "squares", "steady"))
    rest = n_past * steady * steady - 2 * steady * total
    y_times_m = (total * total - squares) / (n_past - 1)
    m_squared = ((n_past - 2) * total * total + squares) / (n_past - 1) ** 2
    best = F.try_divide(F.sum(y_times_m + rest), F.sum(m_squared + rest))
    return F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), best)), F.lit(0.5))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: the mean squared error of the forecast and of the plain mean."""

    def error(of: str) -> F.Column:
        return F.avg(F.pow(F.col(of) - F.col("actual_files"), F.lit(2)))

    return forecast.agg(
        error("predicted_files").alias("forecast_error"), error("mean_files").alias("mean_error")
    )
