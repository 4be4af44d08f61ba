"""The nested KPI report: one row, one struct per section, record lists as arrays.

Each section is a small aggregation turned into a one-row frame
(``collect_list`` over at most one row per group value, sorted by rank), and
the one-row frames are cross-joined. The schema is declared so that readers
of the JSON file can bind it without inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numeric import round_half_even
from ledgerline.operators import kpi as K
from ledgerline.operators.cleaning import exclude_returns
from ledgerline.operators.stats import q4_tests
from ledgerline.operators.sums import sales_sums, summed_q4_tests
from ledgerline.sources.shared import stored

D, L, S, B = T.DoubleType(), T.LongType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_CATEGORY = _struct(("category", S), ("total_revenue", D), ("total_orders", L), ("avg_order_value", D),
                    ("avg_quantity", D), ("revenue_share_pct", D))

REPORT_SCHEMA = _struct(
    ("total_revenue", D),
    ("total_orders", L),
    ("avg_order_value", D),
    ("quarterly", _struct(
        ("quarterly_revenue", T.ArrayType(_struct(("quarter", T.IntegerType()), ("revenue", D)))),
        ("q3_revenue", D), ("q4_revenue", D), ("q4_vs_q3_growth_pct", D),
        ("q4_monthly_revenue", T.ArrayType(_struct(("month", T.IntegerType()), ("revenue", D)))),
    )),
    ("categories", _struct(("all_categories", T.ArrayType(_CATEGORY)), ("top3_categories", T.ArrayType(_CATEGORY)))),
    ("regions", _struct(("region_revenue", T.ArrayType(_struct(("region", S), ("total_revenue", D), ("total_orders", L)))))),
    ("channels", _struct(("channel_revenue", T.ArrayType(
        _struct(("channel", S), ("total_revenue", D), ("total_orders", L), ("share_pct", D)))))),
    ("monthly", _struct(("monthly_trend", T.ArrayType(_struct(
        ("month", T.IntegerType()), ("month_name", S), ("revenue", D), ("orders", L), ("mom_growth_pct", D)))))),
    ("returns", _struct(("overall_return_rate_pct", D), ("by_category", T.ArrayType(
        _struct(("category", S), ("returns", L), ("total", L), ("return_rate_pct", D)))))),
    ("stats_tests", _struct(("t_statistic", D), ("p_value", D), ("cohens_d", D), ("significant", B))),
)


def _records(df: DataFrame, order: Column, cols: list[str], name: str) -> DataFrame:
    """One row holding ``df``'s rows as an array of structs, in ``order``."""
    packed = F.sort_array(F.collect_list(F.struct(order.alias("_o"), *[F.col(c) for c in cols])))
    return df.agg(F.transform(packed, lambda s: F.struct(*[s[c].alias(c) for c in cols])).alias(name))


def kpi_report_by_section(master: DataFrame, deduped: DataFrame) -> DataFrame:
    """Every KPI of the master in one nested row, each section its own aggregation of the master.

    Return rates come from ``deduped`` (after deduplication, before returns
    are removed); everything else from ``master``. Kept as the plain form that
    ``kpi_report`` must equal.
    """
    summary = K.revenue_summary(master)
    quarters = _records(K.quarterly_revenue(master), F.col("quarter"), ["quarter", "revenue"], "quarterly_revenue")
    growth = K.quarter_growth(master)
    q4_months = _records(K.quarter_monthly_revenue(master), F.col("month"), ["month", "revenue"], "q4_monthly_revenue")
    cat_cols = ["category", "total_revenue", "total_orders", "avg_order_value", "avg_quantity", "revenue_share_pct"]
    perf = K.category_performance(master)
    cats = _records(perf, F.col("position"), cat_cols, "all_categories")
    top3 = _records(perf.where(F.col("position") <= 3), F.col("position"), cat_cols, "top3_categories")
    regions = _records(K.region_revenue(master), F.col("position"), ["region", "total_revenue", "total_orders"], "region_revenue")
    channels = _records(K.channel_revenue(master), F.col("position"),
                        ["channel", "total_revenue", "total_orders", "share_pct"], "channel_revenue")
    monthly = _records(K.monthly_trend(master), F.col("month"),
                       ["month", "month_name", "revenue", "orders", "mom_growth_pct"], "monthly_trend")
    overall = K.return_rate_overall(deduped).select("overall_return_rate_pct")
    by_cat = _records(K.return_rate_by(deduped, "category"), F.col("category"),
                      ["category", "returns", "total", "return_rate_pct"], "by_category")
    tests = q4_tests(master).select("t_statistic", "p_value", "cohens_d", "significant")
    parts = [summary, quarters, growth, q4_months, cats, top3, regions, channels, monthly, overall, by_cat, tests]
    return _assemble(parts)


def _r2(c: Column) -> Column:
    return round_half_even(c, 2)


def _d(col: str = "revenue") -> Column:
    return F.sum(col).cast("double")


def kpi_report(deduped: DataFrame) -> DataFrame:
    """Every KPI in one nested row (``REPORT_SCHEMA``) from one pass over the deduplicated sales, returns included.

    Their sums are stored once; otherwise each section's filter would be
    pushed below the aggregation, which gives it a scan of its own.
    """
    return report_from_sums(stored(sales_sums(deduped), "sales-sums"))


def report_from_sums(sums: DataFrame) -> DataFrame:
    """The KPI report of the sales that ``sums`` stand for (see ``ledgerline.operators.sums``)."""
    # Few rows by nature, so one task rolls them up without a shuffle.
    sums = sums.coalesce(1)
    cube = exclude_returns(sums)
    summary = cube.agg(_d().alias("_t"), F.coalesce(F.sum("sales"), F.lit(0)).alias("total_orders")).select(
        _r2(F.coalesce(F.col("_t"), F.lit(0.0))).alias("total_revenue"),
        F.col("total_orders").cast("long").alias("total_orders"),
        _r2(F.try_divide(F.col("_t"), F.col("total_orders"))).alias("avg_order_value"),
    )
    quarters = _records(cube.groupBy("quarter").agg(_d().alias("revenue")), F.col("quarter"), ["quarter", "revenue"],
                        "quarterly_revenue")
    q = F.col("quarter")
    growth = cube.agg(
        F.sum(F.when(q == 3, F.col("revenue"))).cast("double").alias("_p"),
        F.sum(F.when(q == 4, F.col("revenue"))).cast("double").alias("_c"),
    ).select(
        _r2(F.col("_p")).alias("q3_revenue"), _r2(F.col("_c")).alias("q4_revenue"),
        round_half_even(F.try_divide(F.col("_c") - F.col("_p"), F.col("_p")) * 100, 1).alias("q4_vs_q3_growth_pct"),
    )
    q4_months = _records(cube.where(q == 4).groupBy("month").agg(_d().alias("revenue")), F.col("month"),
                         ["month", "revenue"], "q4_monthly_revenue")
    cats = cube.where(F.col("category").isNotNull()).groupBy("category").agg(
        _d().alias("_r"), F.sum("ids").alias("total_orders"), F.sum("revenues").alias("_n"),
        F.sum("quantity").alias("_q"), F.sum("quantities").alias("_qn"))
    all_w = Window.partitionBy()
    perf = cats.select(
        "category", _r2(F.col("_r")).alias("total_revenue"), F.col("total_orders").cast("long").alias("total_orders"),
        _r2(F.try_divide(F.col("_r"), F.col("_n"))).alias("avg_order_value"),
        _r2(F.try_divide(F.col("_q").cast("double"), F.col("_qn"))).alias("avg_quantity"),
        round_half_even(F.try_divide(F.col("_r"), F.sum("_r").over(all_w)) * 100, 1).alias("revenue_share_pct"),
        F.row_number().over(Window.orderBy(F.desc("_r"), F.asc("category"))).alias("position"),
    )
    cat_cols = ["category", "total_revenue", "total_orders", "avg_order_value", "avg_quantity", "revenue_share_pct"]
    all_cats = _records(perf, F.col("position"), cat_cols, "all_categories")
    top3 = _records(perf.where(F.col("position") <= 3), F.col("position"), cat_cols, "top3_categories")
    reg = cube.where(F.col("region").isNotNull()).groupBy("region").agg(_d().alias("_r"), F.sum("ids").alias("_o"))
    regions = _records(
        reg.select("region", _r2(F.col("_r")).alias("total_revenue"), F.col("_o").cast("long").alias("total_orders"),
                   F.row_number().over(Window.orderBy(F.desc("_r"), F.asc("region"))).alias("position")),
        F.col("position"), ["region", "total_revenue", "total_orders"], "region_revenue")
    ch = cube.where(F.col("channel").isNotNull()).groupBy("channel").agg(_d().alias("_r"), F.sum("ids").alias("_o"))
    channels = _records(
        ch.select("channel", _r2(F.col("_r")).alias("total_revenue"), F.col("_o").cast("long").alias("total_orders"),
                  round_half_even(F.try_divide(F.col("_r"), F.sum("_r").over(all_w)) * 100, 1).alias("share_pct"),
                  F.row_number().over(Window.orderBy(F.desc("_r"), F.asc("channel"))).alias("position")),
        F.col("position"), ["channel", "total_revenue", "total_orders", "share_pct"], "channel_revenue")
    mon = cube.groupBy("month").agg(_d().alias("_r"), F.sum("ids").alias("_o"))
    prev = F.lag("_r").over(Window.orderBy("month"))
    monthly = _records(
        mon.select("month", F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMM").alias("month_name"),
                   _r2(F.col("_r")).alias("revenue"), F.col("_o").cast("long").alias("orders"),
                   _r2((F.try_divide(F.col("_r"), prev) - 1) * 100).alias("mom_growth_pct")),
        F.col("month"), ["month", "month_name", "revenue", "orders", "mom_growth_pct"], "monthly_trend")
    flagged = F.coalesce(F.sum(F.col("is_returned") * F.col("sales")), F.lit(0)).cast("long")
    rate = lambda total: _r2(F.try_divide(F.col("returns").cast("double"), F.col(total)) * 100)
    overall = sums.agg(flagged.alias("returns"), F.sum("sales").alias("total")).select(rate("total").alias("overall_return_rate_pct"))
    known = F.coalesce(F.sum(F.when(F.col("is_returned").isNotNull(), F.col("sales"))), F.lit(0))
    by_cat = sums.where(F.col("category").isNotNull()).groupBy("category").agg(flagged.alias("returns"), known.alias("total"))
    by_cat = _records(by_cat.withColumn("return_rate_pct", rate("total")), F.col("category"),
                      ["category", "returns", "total", "return_rate_pct"], "by_category")
    tests = summed_q4_tests(cube).select("t_statistic", "p_value", "cohens_d", "significant")
    parts = [summary, quarters, growth, q4_months, all_cats, top3, regions, channels, monthly, overall, by_cat, tests]
    return _assemble(parts)


def _assemble(parts: list[DataFrame]) -> DataFrame:
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)
    return row.select(
        "total_revenue", "total_orders", "avg_order_value",
        F.struct("quarterly_revenue", "q3_revenue", "q4_revenue", "q4_vs_q3_growth_pct", "q4_monthly_revenue").alias("quarterly"),
        F.struct("all_categories", "top3_categories").alias("categories"),
        F.struct("region_revenue").alias("regions"),
        F.struct("channel_revenue").alias("channels"),
        F.struct("monthly_trend").alias("monthly"),
        F.struct("overall_return_rate_pct", "by_category").alias("returns"),
        F.struct("t_statistic", "p_value", "cohens_d", "significant").alias("stats_tests"),
    )


def report_headline(report: DataFrame) -> DataFrame:
    """The headline fields of a report row, flattened."""
    return report.select(
        F.col("total_revenue").cast("double"),
        F.col("total_orders").cast("long"),
        F.col("avg_order_value").cast("double"),
        F.col("quarterly.q4_vs_q3_growth_pct").alias("q4_vs_q3_growth_pct"),
        F.get(F.col("categories.top3_categories"), 0)["category"].alias("top_category"),
        F.col("returns.overall_return_rate_pct").alias("overall_return_rate_pct"),
        F.col("stats_tests.p_value").alias("p_value"),
        F.col("stats_tests.significant").alias("significant"),
    )
