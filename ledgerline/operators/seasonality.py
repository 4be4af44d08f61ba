"""Seasonal revenue: month factors applied, recovered and the series decomposed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import money_sum, round_scaled
from ledgerline.operators.quantiles import exact_quantiles


def seasonal_revenue(union: DataFrame, month_factors: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Expected line revenue = price x quantity x month factor (2 dp), against the stored revenue.

    A month without a factor uses 1.0. ``month_factors`` has one row per
    month.
    """
    factors = month_factors.select(F.col("month").alias("_m"), F.col("factor").alias("_f"))
    j = union.join(factors, F.month("date") == F.col("_m"), "left")
    factor = F.coalesce(F.col("_f"), F.lit(1.0))
    expected = F.when(
        F.col("date").isNotNull() & F.col("unit_price").isNotNull() & F.col("quantity").isNotNull(),
        round_scaled(F.col("unit_price") * F.col("quantity") * factor, 2),
    )
    matches = F.when(
        F.col("revenue").isNotNull() & expected.isNotNull(), F.abs(F.col("revenue") - expected) <= F.lit(tolerance + 1e-9)
    )
    return j.select("source_rank", "batch_id", "line_no", "revenue", expected.alias("expected_revenue"), matches.alias("matches"))


def implied_month_factors(union: DataFrame, month_factors: DataFrame) -> DataFrame:
    """Exact median of revenue / (price x quantity) per sale month, against the configured factor."""
    base = F.col("unit_price") * F.col("quantity")
    rows = union.where(
        F.col("date").isNotNull() & F.col("revenue").isNotNull() & F.col("unit_price").isNotNull()
        & F.col("quantity").isNotNull() & (base > 0)
    ).select(F.month("date").alias("month"), (F.col("revenue") / base).alias("ratio"))
    med = exact_quantiles(rows, "ratio", 0.5, by=["month"])
    factors = month_factors.select("month", F.col("factor").alias("configured_factor"))
    return (
        med.join(factors, on="month", how="left")
        .select(
            F.col("month").cast("int"),
            F.col("n").alias("rows"),
            F.col("quantile").alias("implied_factor"),
            "configured_factor",
            (F.col("quantile") - F.col("configured_factor")).alias("deviation"),
        )
        .orderBy("month")
    )


def seasonal_decomposition(master: DataFrame, period: int = 7) -> DataFrame:
    """Classical additive decomposition of daily revenue: trend, seasonal and residual parts.

    trend: centred moving average over one period (a 2 x period average for
    an even period), NULL where the window is incomplete; seasonal: the mean
    detrended value of the position in the period (day of week for 7),
    centred to sum to zero; residual: revenue - trend - seasonal. The series
    has one row per sale date, so the windows run over aggregated rows.
    """
    daily = master.groupBy("date").agg(money_sum(F.col("revenue")).alias("revenue"))
    order = Window.orderBy("date")
    half = period // 2
    if period % 2:
        w = order.rowsBetween(-half, half)
        trend = F.when(F.count("revenue").over(w) == period, F.avg("revenue").over(w))
    else:
        w = order.rowsBetween(-half, half)
        s = F.sum("revenue").over(w)
        edges = F.first("revenue").over(w) + F.last("revenue").over(w)
        trend = F.when(F.count("revenue").over(w) == period + 1, (s - edges / 2) / period)
    pos = F.pmod(F.datediff(F.col("date"), F.lit("1970-01-05").cast("date")), F.lit(period))
    t = daily.select("date", "revenue", trend.alias("trend"), pos.cast("int").alias("position"))
    raw = t.groupBy("position").agg(F.avg(F.col("revenue") - F.col("trend")).alias("_s"))
    seasonal = raw.select("position", (F.col("_s") - F.avg("_s").over(Window.partitionBy())).alias("seasonal"))
    j = t.join(seasonal, on="position", how="left")
    return j.select(
        "date", "revenue", "trend", "seasonal",
        (F.col("revenue") - F.col("trend") - F.col("seasonal")).alias("residual"), "position",
    ).orderBy("date")
