"""KPI jobs over the master table (and the deduplicated table for return rates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import kpi as K
from ledgerline.operators import stats as S
from ledgerline.plans.mart import SalesMart


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return K.revenue_summary(SalesMart(spark, root).master)


def quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return K.quarterly_revenue(SalesMart(spark, root).master)


def quarter_growth(spark: SparkSession, root: str) -> DataFrame:
    return K.quarter_growth(SalesMart(spark, root).master)


def quarter_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return K.quarter_monthly_revenue(SalesMart(spark, root).master)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return K.category_performance(SalesMart(spark, root).master)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The three categories with the highest revenue after cleaning."""
    return K.top_categories(SalesMart(spark, root).master, k=3)


def region_revenue(spark: SparkSession, root: str) -> DataFrame:
    return K.region_revenue(SalesMart(spark, root).master)


def channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    return K.channel_revenue(SalesMart(spark, root).master)


def return_rate_overall(spark: SparkSession, root: str) -> DataFrame:
    return K.return_rate_overall(SalesMart(spark, root).deduped)


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    return K.return_rate_by(SalesMart(spark, root).deduped, "category")


def return_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return K.return_rate_by(SalesMart(spark, root).deduped, "channel")


def category_quarter_pivot(spark: SparkSession, root: str) -> DataFrame:
    return K.category_quarter_pivot(SalesMart(spark, root).master)


def two_sample_ttest(spark: SparkSession, root: str) -> DataFrame:
    return S.two_sample_ttest(SalesMart(spark, root).master)


def effect_size(spark: SparkSession, root: str) -> DataFrame:
    return S.effect_size(SalesMart(spark, root).master)


def ttest_by_category(spark: SparkSession, root: str) -> DataFrame:
    return S.ttest_by_category(SalesMart(spark, root).master)


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    return K.share_of_total(SalesMart(spark, root).master)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return K.monthly_trend(SalesMart(spark, root).master)


def monthly_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return K.monthly_trend(SalesMart(spark, root).master, by=["year"])


def quarterly_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    return K.quarterly_revenue_by_year(SalesMart(spark, root).master)


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return K.weekly_revenue(SalesMart(spark, root).master)


def category_quarter_growth(spark: SparkSession, root: str) -> DataFrame:
    return K.category_quarter_growth(SalesMart(spark, root).master)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    return K.sales_cube(SalesMart(spark, root).master)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    mart = SalesMart(spark, root)
    return K.product_performance(mart.master, mart.table("product_catalog"))


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return K.top_customers(SalesMart(spark, root).master, k=k)


def revenue_correlation(spark: SparkSession, root: str) -> DataFrame:
    return S.revenue_correlation(SalesMart(spark, root).master)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return K.daily_revenue(SalesMart(spark, root).master)


def customer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.customer_repeat_rate(SalesMart(spark, root).master)


def category_region_matrix(spark: SparkSession, root: str) -> DataFrame:
    return K.category_region_matrix(SalesMart(spark, root).master)
