"""Revenue KPIs over the master table.

Every grouped KPI is a partial + final hash aggregation. Money is summed
exactly (``money_sum``) and rounded half to even only at the end, from the
unrounded sums. Rows whose group key is NULL are left out of that group's KPI
(and out of its shares); headline totals keep them. Ranks, shares and
period-over-period changes are windows over the aggregated rows, which number
at most one per group value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import MONEY_TYPE, growth_pct, money_sum, pct, round_half_even, safe_div

QUARTERS = (1, 2, 3, 4)


def _rev() -> Column:
    return money_sum(F.col("revenue"))


def _position(*order: Column, by: list[str] | None = None) -> Column:
    w = Window.partitionBy(*(by or [])).orderBy(*order)
    return F.row_number().over(w)


def revenue_summary(master: DataFrame) -> DataFrame:
    """total_revenue (0 with no rows), total_orders (rows) and avg_order_value."""
    agg = master.agg(_rev().alias("_rev"), F.count(F.lit(1)).alias("total_orders"))
    return agg.select(
        round_half_even(F.coalesce(F.col("_rev"), F.lit(0.0)), 2).alias("total_revenue"),
        F.col("total_orders"),
        round_half_even(safe_div(F.col("_rev"), F.col("total_orders")), 2).alias("avg_order_value"),
    )


def quarterly_revenue(master: DataFrame) -> DataFrame:
    """Unrounded revenue per quarter present, years pooled, ascending."""
    return master.groupBy("quarter").agg(_rev().alias("revenue")).orderBy("quarter")


def quarter_growth(master: DataFrame, current: int = 4, previous: int = 3) -> DataFrame:
    """Q3 and Q4 revenue (2 dp) and the growth of Q4 over Q3 in percent (1 dp)."""
    q = F.col("quarter")
    agg = master.agg(
        money_sum(F.when(q == previous, F.col("revenue"))).alias("_prev"),
        money_sum(F.when(q == current, F.col("revenue"))).alias("_cur"),
    )
    return agg.select(
        round_half_even(F.col("_prev"), 2).alias(f"q{previous}_revenue"),
        round_half_even(F.col("_cur"), 2).alias(f"q{current}_revenue"),
        round_half_even(pct(F.col("_cur") - F.col("_prev"), F.col("_prev")), 1).alias(f"q{current}_vs_q{previous}_growth_pct"),
    )


def quarter_monthly_revenue(master: DataFrame, quarter: int = 4) -> DataFrame:
    """Unrounded revenue of each month present inside one quarter."""
    return (
        master.where(F.col("quarter") == quarter)
        .groupBy("month")
        .agg(_rev().alias("revenue"))
        .orderBy("month")
    )


def category_performance(master: DataFrame, key: str = "category") -> DataFrame:
    """Per non-null key: revenue, orders, mean revenue and quantity, share, rank by revenue."""
    g = master.where(F.col(key).isNotNull()).groupBy(key).agg(
        _rev().alias("_rev"),
        F.count("transaction_id").alias("total_orders"),
        F.count("revenue").alias("_n"),
        F.avg("quantity").alias("_qty"),
    )
    total = F.sum("_rev").over(Window.partitionBy())
    return g.select(
        F.col(key),
        round_half_even(F.col("_rev"), 2).alias("total_revenue"),
        F.col("total_orders"),
        round_half_even(safe_div(F.col("_rev"), F.col("_n")), 2).alias("avg_order_value"),
        round_half_even(F.col("_qty"), 2).alias("avg_quantity"),
        round_half_even(pct(F.col("_rev"), total), 1).alias("revenue_share_pct"),
        _position(F.desc("_rev"), F.asc(key)).alias("position"),
    ).orderBy("position")


def top_categories(master: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best categories of ``category_performance``; shares stay relative to all."""
    perf = category_performance(master)
    return perf.where(F.col("position") <= k).select(
        "position", "category", "total_revenue", "total_orders", "avg_order_value", "avg_quantity", "revenue_share_pct"
    ).orderBy("position")


def region_revenue(master: DataFrame) -> DataFrame:
    """Per non-null region: revenue (2 dp), orders and rank by revenue."""
    g = master.where(F.col("region").isNotNull()).groupBy("region").agg(
        _rev().alias("_rev"), F.count("transaction_id").alias("total_orders")
    )
    return g.select(
        "region",
        round_half_even(F.col("_rev"), 2).alias("total_revenue"),
        "total_orders",
        _position(F.desc("_rev"), F.asc("region")).alias("position"),
    ).orderBy("position")


def channel_revenue(master: DataFrame) -> DataFrame:
    """Per non-null channel: revenue (2 dp), orders, share (1 dp) and rank by revenue."""
    g = master.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        _rev().alias("_rev"), F.count("transaction_id").alias("total_orders")
    )
    total = F.sum("_rev").over(Window.partitionBy())
    return g.select(
        "channel",
        round_half_even(F.col("_rev"), 2).alias("total_revenue"),
        "total_orders",
        round_half_even(pct(F.col("_rev"), total), 1).alias("share_pct"),
        _position(F.desc("_rev"), F.asc("channel")).alias("position"),
    ).orderBy("position")


def return_rate_overall(deduped: DataFrame) -> DataFrame:
    """Returned share of deduplicated rows (returns still present): NULL flags count as rows."""
    agg = deduped.agg(F.sum("is_returned").cast("long").alias("returns"), F.count(F.lit(1)).alias("total_rows"))
    return agg.select(
        F.coalesce(F.col("returns"), F.lit(0)).cast("long").alias("returns"),
        "total_rows",
        round_half_even(pct(F.coalesce(F.col("returns"), F.lit(0)).cast("double"), F.col("total_rows")), 2).alias(
            "overall_return_rate_pct"
        ),
    )


def return_rate_by(deduped: DataFrame, key: str) -> DataFrame:
    """Per non-null key: returns, non-null flags and their ratio in percent (2 dp)."""
    g = deduped.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(F.sum("is_returned"), F.lit(0)).cast("long").alias("returns"),
        F.count("is_returned").alias("total"),
    )
    return g.select(
        key, "returns", "total", round_half_even(pct(F.col("returns").cast("double"), F.col("total")), 2).alias("return_rate_pct")
    ).orderBy(key)


def category_quarter_pivot(master: DataFrame) -> DataFrame:
    """Category x quarter revenue matrix; an empty cell is NULL, not 0."""
    p = master.where(F.col("category").isNotNull()).groupBy("category").pivot("quarter", list(QUARTERS)).agg(_rev())
    return p.select("category", *[F.col(str(q)).alias(f"q{q}") for q in QUARTERS]).orderBy("category")


SHARE_DIMENSIONS = ("category", "region", "channel", "payment_method")


def share_of_total(master: DataFrame, dimensions: tuple[str, ...] = SHARE_DIMENSIONS) -> DataFrame:
    """Each group's percentage of revenue, per dimension, in one pass over the master.

    The master is summed by all dimensions together; only those few groups are
    then expanded to one (dimension, value) pair per dimension.
    """
    groups = master.groupBy(*dimensions).agg(F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("_r"))
    pairs = F.inline(
        F.array(
            *[
                F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), F.col("_r").alias("_r"))
                for d in dimensions
            ]
        )
    )
    g = (
        groups.select(pairs)
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.sum("_r").cast("double").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy("dimension"))
    return g.select("dimension", "value", "revenue", round_half_even(pct(F.col("revenue"), total), 1).alias("share_pct")).orderBy(
        "dimension", "value"
    )


def monthly_trend(master: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue (2 dp) and orders per month with the change from the previous month present."""
    by = list(by or [])
    g = master.groupBy(*by, "month", "month_name").agg(_rev().alias("_rev"), F.count("transaction_id").alias("orders"))
    prev = F.lag("_rev").over(Window.partitionBy(*by).orderBy("month"))
    return g.select(
        *by,
        "month",
        "month_name",
        round_half_even(F.col("_rev"), 2).alias("revenue"),
        "orders",
        round_half_even(growth_pct(F.col("_rev"), prev), 2).alias("mom_growth_pct"),
    ).orderBy(*by, "month")


def quarterly_revenue_by_year(master: DataFrame) -> DataFrame:
    """Revenue and orders per (year, quarter) with growth over the previous quarter of that year."""
    g = master.groupBy("year", "quarter").agg(_rev().alias("revenue"), F.count("transaction_id").alias("orders"))
    prev = F.lag("revenue").over(Window.partitionBy("year").orderBy("quarter"))
    return g.select(
        "year", "quarter", "revenue", "orders", round_half_even(growth_pct(F.col("revenue"), prev), 1).alias("qoq_growth_pct")
    ).orderBy("year", "quarter")


def weekly_revenue(master: DataFrame) -> DataFrame:
    """Revenue, orders and mean revenue per ISO week number, years pooled."""
    g = master.groupBy("week").agg(
        _rev().alias("revenue"), F.count("transaction_id").alias("orders"), F.count(F.lit(1)).alias("_rows")
    )
    return g.select(
        "week", "revenue", "orders", round_half_even(safe_div(F.col("revenue"), F.col("_rows")), 2).alias("avg_order_value")
    ).orderBy("week")


def category_quarter_growth(master: DataFrame, current: int = 4, previous: int = 3) -> DataFrame:
    """Per non-null category: Q3 and Q4 revenue (2 dp) and Q4-over-Q3 growth (1 dp)."""
    q = F.col("quarter")
    g = master.where(F.col("category").isNotNull()).groupBy("category").agg(
        money_sum(F.when(q == previous, F.col("revenue"))).alias("_prev"),
        money_sum(F.when(q == current, F.col("revenue"))).alias("_cur"),
    )
    return g.select(
        "category",
        round_half_even(F.col("_prev"), 2).alias("q3_revenue"),
        round_half_even(F.col("_cur"), 2).alias("q4_revenue"),
        round_half_even(pct(F.col("_cur") - F.col("_prev"), F.col("_prev")), 1).alias("growth_pct"),
    ).orderBy("category")


def sales_cube(master: DataFrame) -> DataFrame:
    """Additive cube by (year, quarter, month, category, region, channel).

    revenue (unrounded), rows, orders (non-null ids) and quantity roll up to
    every grouped KPI of a subset of the keys.
    """
    keys = ["year", "quarter", "month", "category", "region", "channel"]
    return master.groupBy(*keys).agg(
        _rev().alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
        F.count("transaction_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
    )


def product_variants(name: Column, separator: str = " - ") -> Column:
    """The name itself and every prefix that ends just before a ``separator``."""
    parts = F.split(name, separator.replace("-", r"\-"))
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.when(i < F.size(parts), F.array_join(F.slice(parts, F.lit(1), i), separator)),
    )
    return F.array_distinct(F.filter(F.concat(F.array(name), prefixes), lambda x: x.isNotNull()))


def product_performance(master: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and orders per catalogue product, ranked inside its catalogue category.

    A row belongs to product p when its name is p or starts with p followed by
    ' - '. Each row's candidate names are matched against the (small,
    broadcast) catalogue with an equi-join; products without rows get 0.
    """
    cat = catalog.select("product_name", F.col("category").alias("_cat"))
    rows = master.where(F.col("product_name").isNotNull()).select(
        F.explode(product_variants(F.col("product_name"))).alias("product_name"), "revenue", "transaction_id"
    )
    matched = rows.join(cat.select("product_name"), on="product_name", how="inner")
    g = matched.groupBy("product_name").agg(_rev().alias("revenue"), F.count("transaction_id").alias("orders"))
    out = cat.join(g, on="product_name", how="left").select(
        "product_name",
        F.col("_cat").alias("category"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )
    rank = _position(F.desc("revenue"), F.asc("product_name"), by=["category"])
    return out.withColumn("rank_in_category", rank).orderBy("category", "rank_in_category")


def top_customers(master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, their rows and share of revenue.

    The per-customer aggregation is distributed; only the top ``k`` rows are
    brought together (``TakeOrderedAndProject``).
    """
    known = master.where(F.col("customer_id").isNotNull())
    total = known.agg(_rev().alias("_total"))
    g = known.groupBy("customer_id").agg(_rev().alias("revenue"), F.count(F.lit(1)).alias("orders"))
    top = g.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(k)
    return (
        top.crossJoin(F.broadcast(total))
        .select(
            _position(F.desc("revenue"), F.asc("customer_id")).alias("position"),
            "customer_id",
            "revenue",
            "orders",
            round_half_even(pct(F.col("revenue"), F.col("_total")), 2).alias("share_pct"),
        )
        .orderBy("position")
    )


def daily_revenue(master: DataFrame) -> DataFrame:
    """Revenue (unrounded) and orders per sale date, oldest first."""
    return master.groupBy("date").agg(_rev().alias("revenue"), F.count("transaction_id").alias("orders")).orderBy("date")


def customer_repeat_rate(master: DataFrame) -> DataFrame:
    """Per non-null channel: customers, repeat customers (more than one row), their shares.

    repeat_customer_pct: repeat customers / customers * 100 (2 dp);
    repeat_revenue_pct: revenue of repeat customers / revenue of all known
    customers in the channel * 100 (1 dp). Customers are compared exactly.
    """
    per = master.where(F.col("channel").isNotNull() & F.col("customer_id").isNotNull()).groupBy("channel", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), _rev().alias("_rev"))
    g = per.groupBy("channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_rows") > 1).alias("repeat_customers"),
        F.sum(F.when(F.col("_rows") > 1, F.col("_rev"))).alias("_rep"),
        F.sum("_rev").alias("_all"),
    )
    return g.select(
        "channel", "customers", "repeat_customers",
        round_half_even(pct(F.col("repeat_customers").cast("double"), F.col("customers")), 2).alias("repeat_customer_pct"),
        round_half_even(pct(F.coalesce(F.col("_rep"), F.lit(0.0)), F.col("_all")), 1).alias("repeat_revenue_pct"),
    ).orderBy("channel")


def category_region_matrix(master: DataFrame) -> DataFrame:
    """Revenue and orders per (category, region), with each cell's share of its category's revenue."""
    g = master.where(F.col("category").isNotNull() & F.col("region").isNotNull()).groupBy("category", "region").agg(
        _rev().alias("revenue"), F.count("transaction_id").alias("orders"))
    share = round_half_even(pct(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("category"))), 1)
    return g.select("category", "region", "revenue", "orders", share.alias("category_share_pct")).orderBy("category", "region")
