"""Jobs on how transactions and revenue changed as deliveries landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import history as H
from ledgerline.plans.incremental import new_version
from ledgerline.plans.mart import SalesMart, work_dir
from ledgerline.schema import CONFORMED_COLUMNS, CONFORMED_SCHEMA
from ledgerline.sources import stores


def add_deliveries(rows: DataFrame, store: str) -> None:
    """Adds conformed rows to the history's deliveries, in a folder of their own."""
    stores.write_parquet(rows.select(*CONFORMED_COLUMNS), f"{store}/deliveries/run={new_version()}")


def store_history(spark: SparkSession, store: str) -> DataFrame:
    """Stores the versions of all transactions delivered so far as a new table and returns it."""
    deliveries = spark.read.schema(CONFORMED_SCHEMA).parquet(f"{store}/deliveries/run=*")
    path = f"{store}/history/v={new_version()}"
    versions = H.transaction_versions(deliveries)
    stores.write_parquet(versions, path)
    return spark.read.schema(versions.schema).parquet(path)


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each transaction with its validity period, from a stored history fed with all deliveries."""
    store = work_dir(spark, "transaction_history")
    add_deliveries(SalesMart(spark, root).union(), store)
    return store_history(spark, store)


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each sale month's revenue as reported at every later month end."""
    return H.revenue_restatement(SalesMart(spark, root).union())
