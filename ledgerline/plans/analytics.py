"""Sketch, seasonality and current-state jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import seasonality as SE
from ledgerline.operators import sketches as SK
from ledgerline.operators.upsert import latest_per_key
from ledgerline.plans.mart import SalesMart


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_distinct_by(SalesMart(spark, root).master, "channel", "customer_id")


def approx_top_customers(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    return SK.heavy_hitters(SalesMart(spark, root).master, "customer_id", phi)


def seasonal_revenue(spark: SparkSession, root: str) -> DataFrame:
    mart = SalesMart(spark, root)
    return SE.seasonal_revenue(mart.union(), mart.table("month_factors"))


def implied_month_factors(spark: SparkSession, root: str) -> DataFrame:
    mart = SalesMart(spark, root)
    return SE.implied_month_factors(mart.union(), mart.table("month_factors"))


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return SE.seasonal_decomposition(SalesMart(spark, root).master)


def current_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery per transaction id over all landed rows (whole-table form of the upsert)."""
    return latest_per_key(SalesMart(spark, root).union())
