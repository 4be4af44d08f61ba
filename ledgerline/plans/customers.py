"""Jobs on customers and payment methods over the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import customers as C
from ledgerline.plans.mart import SalesMart


def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    return C.customer_lifetime(SalesMart(spark, root).master)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return C.customer_cohort_retention(SalesMart(spark, root).master)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    mart = SalesMart(spark, root)
    return C.product_affinity(mart.master, mart.table("product_catalog"))


def payment_method_trend(spark: SparkSession, root: str) -> DataFrame:
    return C.payment_method_trend(SalesMart(spark, root).master)
