"""Dashboard tables: the values, order, labels and highlights of each chart.

Each table is what a BI tool needs to draw one chart; nothing is drawn here.
Each function takes sales or their sums (``ledgerline.operators.sums``), without
returns. Amounts in millions are scaled once, labels are rounded half to even before
formatting, and growth labels carry their real sign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import (
    count_label,
    dollars_label,
    fixed,
    millions_label,
    percent_label,
    signed_percent_label,
    signed_whole_percent_label,
)
from ledgerline.functions.numeric import money_sum, pct, round_half_even, safe_div
from ledgerline.operators.kpi import QUARTERS


def _all() -> Window:
    return Window.partitionBy()


def _rev():
    return money_sum(F.col("revenue"))


def _revenues(sales: DataFrame):
    """How many sales have a revenue."""
    return F.sum("revenues") if "revenues" in sales.columns else F.count("revenue")


def dash_monthly(master: DataFrame) -> DataFrame:
    """Monthly revenue (and in millions) with fourth-quarter months flagged."""
    g = master.groupBy("month", "month_name").agg(_rev().alias("revenue"))
    return g.select(
        "month", "month_name", "revenue", (F.col("revenue") / F.lit(1e6)).alias("revenue_millions"),
        (F.col("month") >= 10).alias("is_q4"),
    ).orderBy("month")


def dash_quarterly(master: DataFrame) -> DataFrame:
    """Quarterly bars with value labels, the Q4 flag and the Q3-to-Q4 growth caption."""
    g = master.groupBy("quarter").agg(_rev().alias("revenue"))
    q3 = F.max(F.when(F.col("quarter") == 3, F.col("revenue"))).over(_all())
    q4 = F.max(F.when(F.col("quarter") == 4, F.col("revenue"))).over(_all())
    growth = pct(q4 - q3, q3)
    caption = F.when(growth.isNotNull(), F.concat(signed_whole_percent_label(growth), F.lit(" Q4 Growth")))
    return g.select(
        "quarter",
        F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter_label"),
        "revenue",
        millions_label(F.col("revenue"), 2).alias("value_label"),
        (F.col("quarter") == 4).alias("is_q4"),
        caption.alias("growth_label"),
    ).orderBy("quarter")


def dash_categories(master: DataFrame, top: int = 3) -> DataFrame:
    """Category bars, smallest first, labelled in millions, with the top three flagged."""
    g = master.where(F.col("category").isNotNull()).groupBy("category").agg(_rev().alias("revenue"))
    bar = F.row_number().over(Window.orderBy(F.asc("revenue"), F.desc("category")))
    position = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("category")))
    return g.select(
        "category", "revenue", millions_label(F.col("revenue"), 2).alias("value_label"),
        bar.alias("bar_order"), (position <= top).alias("is_top3"),
    ).orderBy("bar_order")


def dash_region_share(master: DataFrame) -> DataFrame:
    """Each region's share of revenue for a pie chart, in region name order."""
    g = master.where(F.col("region").isNotNull()).groupBy("region").agg(_rev().alias("revenue"))
    share = round_half_even(pct(F.col("revenue"), F.sum("revenue").over(_all())), 1)
    return g.select("region", "revenue", share.alias("share_pct")).select(
        "region", "revenue", "share_pct", F.concat(fixed(F.col("share_pct"), 1), F.lit("%")).alias("share_label")
    ).orderBy("region")


def dash_channels(master: DataFrame) -> DataFrame:
    """Channel bars in millions, highest first, with value labels."""
    g = master.where(F.col("channel").isNotNull()).groupBy("channel").agg(_rev().alias("revenue"))
    return g.select(
        "channel", "revenue", (F.col("revenue") / F.lit(1e6)).alias("revenue_millions"),
        millions_label(F.col("revenue"), 2).alias("value_label"),
        F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("channel"))).alias("position"),
    ).orderBy("position")


def dash_heatmap(master: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Category x quarter cells in millions; cells above 60% of the largest are highlighted.

    Every category meets every quarter present: the cells come from a pivot
    over the four quarters, unpivoted back to rows, so an empty cell is NULL,
    is not highlighted and does not affect the largest cell.
    """
    wide = master.groupBy("category").pivot("quarter", list(QUARTERS)).agg(_rev().alias("rev"), F.count(F.lit(1)).alias("n"))
    present = [F.coalesce(F.max(F.col(f"{q}_n")).over(_all()), F.lit(0)) > 0 for q in QUARTERS]
    quarters = F.array(*[
        F.struct(F.lit(q).cast("int").alias("quarter"), F.col(f"{q}_rev").alias("_rev"), p.alias("_present"))
        for q, p in zip(QUARTERS, present, strict=True)
    ])
    cells = wide.select("category", quarters.alias("_quarters")).select("category", F.inline("_quarters"))
    cells = cells.where(F.col("category").isNotNull() & F.col("_present"))
    millions = F.col("_rev") / F.lit(1e6)
    top = F.max(millions).over(_all())
    return cells.select(
        "category", "quarter", millions.alias("revenue_millions"),
        F.when(millions.isNotNull(), F.concat(F.lit("$"), fixed(millions, 1), F.lit("M"))).alias("label"),
        F.coalesce(millions > F.lit(threshold) * top, F.lit(False)).alias("highlight"),
    ).orderBy("category", "quarter")


def dash_avg_order_value(master: DataFrame) -> DataFrame:
    """Mean revenue per transaction by category, highest first, in whole dollars."""
    g = master.where(F.col("category").isNotNull()).groupBy("category").agg(
        safe_div(_rev(), _revenues(master)).alias("avg_revenue")
    )
    return g.select(
        "category", "avg_revenue", dollars_label(F.col("avg_revenue")).alias("label"),
        F.row_number().over(Window.orderBy(F.desc("avg_revenue"), F.asc("category"))).alias("position"),
    ).orderBy("position")


def dash_kpi_cards(report: DataFrame) -> DataFrame:
    """Eight headline cards (position, label, value) from the one-row KPI report."""
    top = F.get(F.col("categories.top3_categories"), 0)["category"]
    online = F.get(F.filter(F.col("channels.channel_revenue"), lambda c: c["channel"] == F.lit("Online")), 0)["share_pct"]
    cards = [
        ("Total Revenue", millions_label(F.col("total_revenue"), 2)),
        ("Total Orders", count_label(F.col("total_orders"))),
        ("Avg Order Value", dollars_label(F.col("avg_order_value"))),
        ("Q4 Growth vs Q3", signed_percent_label(F.col("quarterly.q4_vs_q3_growth_pct"))),
        ("Top Category", top),
        ("Return Rate", percent_label(F.col("returns.overall_return_rate_pct"))),
        ("Q4 Revenue", millions_label(F.col("quarterly.q4_revenue"), 2)),
        ("Online Share", percent_label(online)),
    ]
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("label"), value.cast("string").alias("value"))
        for i, (label, value) in enumerate(cards)
    ])
    return report.select(F.inline(rows))
