"""How customers buy: lifetime figures, retention, products bought together, and how they pay.

All operators read the master. Customer ids are compared exactly as stored and
rows without one are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import money_sum, pct, round_half_even
from ledgerline.operators.kpi import product_variants


def customer_lifetime(master: DataFrame) -> DataFrame:
    """Per customer: first and last sale date, orders (rows), unrounded revenue and the days between."""
    g = master.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("date").alias("first_sale_date"),
        F.max("date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.col("revenue")).alias("revenue"),
    )
    return g.withColumn("days_between", F.datediff("last_sale_date", "first_sale_date"))


def customer_cohort_retention(master: DataFrame) -> DataFrame:
    """Customers by the month of their first sale, and how many of them buy in each month since.

    Rows are first combined to one per customer and month, so a customer with
    very many sales is a few rows by the time their months are put in order.
    """
    monthly = master.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.trunc("date", "MM").alias("month")).agg(
        money_sum(F.col("revenue")).alias("revenue"))
    dated = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    g = dated.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), money_sum(F.col("revenue")).alias("revenue"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return g.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        round_half_even(pct(F.col("active_customers"), F.col("cohort_size")), 1).alias("retention_pct"), "revenue",
    ).orderBy("cohort_month", "months_since")


def product_affinity(master: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of catalogue products bought by the same customers, with their lift over chance.

    A row belongs to a product as in ``product_performance``. Customers with the
    same set of products are counted together before sets turn into pairs, and a
    set never holds more than the catalogue does.
    """
    rows = master.where(F.col("customer_id").isNotNull() & F.col("product_name").isNotNull()).select(
        "customer_id", F.explode(product_variants(F.col("product_name"))).alias("product_name"))
    baskets = rows.join(catalog.select("product_name"), "product_name").groupBy("customer_id").agg(
        F.sort_array(F.collect_set("product_name")).alias("products"))
    sets = baskets.groupBy("products").agg(F.count(F.lit(1)).alias("customers"))
    # The pair of a product with itself carries its own customers; the pair of nulls carries all customers.
    first = sets.select(F.explode(F.concat("products", F.array(F.lit(None).cast("string")))).alias("product_a"), "products", "customers")
    partners = F.when(F.col("product_a").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.filter("products", lambda p: p >= F.col("product_a")))
    pairs = first.select("product_a", F.explode(partners).alias("product_b"), "customers").groupBy("product_a", "product_b").agg(
        F.sum("customers").alias("customers_both"))
    own = F.when(F.col("product_a") == F.col("product_b"), F.col("customers_both"))
    counted = (
        pairs.withColumn("_n", F.max(F.when(F.col("product_a").isNull(), F.col("customers_both"))).over(Window.partitionBy()))
        .withColumn("customers_a", F.max(own).over(Window.partitionBy("product_a")))
        .withColumn("customers_b", F.max(own).over(Window.partitionBy("product_b")))
    )
    lift = F.col("customers_both").cast("double") * F.col("_n") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return counted.where("product_a <> product_b").select(
        "product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift")
    ).orderBy("product_a", "product_b")


def payment_method_trend(master: DataFrame) -> DataFrame:
    """Each payment method's share of every month's revenue, and its change from the month before.

    Months pool the years. Every method has a row in every month present, with
    revenue 0 where it wasn't used.
    """
    g = master.where(F.col("payment_method").isNotNull()).groupBy("month", "month_name", "payment_method").agg(
        money_sum(F.col("revenue")).alias("revenue"))
    months = g.withColumn("_methods", F.collect_set("payment_method").over(Window.partitionBy())).groupBy("month", "month_name").agg(
        F.first("_methods").alias("_methods"),
        F.sum("revenue").alias("_total"),
        F.map_from_entries(F.collect_list(F.struct("payment_method", "revenue"))).alias("_revenue"),
    )
    cells = months.select("month", "month_name", "_total", "_revenue", F.explode("_methods").alias("payment_method")).withColumn(
        "revenue", F.coalesce(F.try_element_at("_revenue", F.col("payment_method")), F.lit(0.0)))
    shares = cells.withColumn("_share", pct(F.col("revenue"), F.col("_total")))
    before = F.lag("_share").over(Window.partitionBy("payment_method").orderBy("month"))
    return shares.select(
        "month", "month_name", "payment_method", "revenue",
        round_half_even(F.col("_share"), 1).alias("share_pct"),
        round_half_even(F.col("_share") - before, 2).alias("share_change_pts"),
    ).orderBy("month", "payment_method")
