"""Dashboard jobs: each chart's table from the master (and the cards from the report)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import dashboard as D
from ledgerline.operators.cleaning import exclude_returns
from ledgerline.operators.report import kpi_report
from ledgerline.plans.builds import StoredMart, published_mart, store_master
from ledgerline.plans.mart import SalesMart, work_dir
from ledgerline.sources import stores


def dash_monthly(spark: SparkSession, root: str) -> DataFrame:
    return D.dash_monthly(SalesMart(spark, root).master)


def dash_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return D.dash_quarterly(SalesMart(spark, root).master)


def dash_categories(spark: SparkSession, root: str) -> DataFrame:
    return D.dash_categories(SalesMart(spark, root).master)


def dash_region_share(spark: SparkSession, root: str) -> DataFrame:
    return D.dash_region_share(SalesMart(spark, root).master)


def dash_channels(spark: SparkSession, root: str) -> DataFrame:
    return D.dash_channels(SalesMart(spark, root).master)


def dash_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return D.dash_heatmap(SalesMart(spark, root).master)


def dash_avg_order_value(spark: SparkSession, root: str) -> DataFrame:
    return D.dash_avg_order_value(SalesMart(spark, root).master)


def dash_kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    return D.dash_kpi_cards(kpi_report(SalesMart(spark, root).deduped))


DASHBOARDS = {
    "monthly": D.dash_monthly,
    "quarterly": D.dash_quarterly,
    "categories": D.dash_categories,
    "region_share": D.dash_region_share,
    "channels": D.dash_channels,
    "heatmap": D.dash_heatmap,
    "avg_order_value": D.dash_avg_order_value,
}


def write_dashboards(spark: SparkSession, build: StoredMart, out_dir: str) -> DataFrame:
    """Writes all eight dashboard tables from a build's sums and report, without reading its sales; rows per table."""
    # Few rows by nature, so one task makes each table without a shuffle.
    sales = exclude_returns(build.sums(spark).coalesce(1))
    tables = {name: fn(sales) for name, fn in DASHBOARDS.items()} | {"kpi_cards": D.dash_kpi_cards(build.report(spark))}
    for name, df in tables.items():
        stores.write_parquet(df, f"{out_dir.rstrip('/')}/{name}")
    counts = [spark.read.schema(df.schema).parquet(f"{out_dir.rstrip('/')}/{name}").agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def dashboard_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rebuild all eight dashboard tables from the build published in ``folder``; without a folder, from a new build of ``root``."""
    build = published_mart(spark, folder) if folder else store_master(spark, root)
    return write_dashboards(spark, build, work_dir(spark, "dashboards"))
