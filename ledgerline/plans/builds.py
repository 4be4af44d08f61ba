"""One build of the mart in a folder: its tables, and jobs that read what an earlier run published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import cleaning_audit
from ledgerline.operators.report import REPORT_SCHEMA, report_from_sums
from ledgerline.operators.sums import SUMS_SCHEMA, sales_sums
from ledgerline.plans.mart import SalesMart, work_dir
from ledgerline.schema import MASTER_COLUMNS, MASTER_SCHEMA
from ledgerline.sources import stores, versions


@dataclass
class StoredMart:
    """The tables of one build: master, deduped (returns present), sums, audit and report."""

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def master(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MASTER_SCHEMA).parquet(self.path("master")).select(*MASTER_COLUMNS)

    def deduped(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MASTER_SCHEMA).parquet(self.path("deduped"))

    def sums(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SUMS_SCHEMA).parquet(self.path("sums"))

    def report(self, spark: SparkSession) -> DataFrame:
        return stores.read_report_json(spark, self.path("report"), REPORT_SCHEMA)


def write_summaries(build: StoredMart, deduped: DataFrame) -> None:
    """The build's sums, from one pass over ``deduped``, and the report that follows from them."""
    stores.write_parquet(sales_sums(deduped), build.path("sums"))
    stores.write_report_json(report_from_sums(build.sums(deduped.sparkSession)), build.path("report"))


def write_mart(spark: SparkSession, root: str, folder: str) -> StoredMart:
    """The cleaning job: all tables of a build as one version of ``folder``, not yet published."""
    mart = SalesMart(spark, root)
    build = StoredMart(versions.new_version(spark, folder))
    stores.write_parquet(mart.master, build.path("master"))
    stores.write_parquet(mart.deduped, build.path("deduped"))
    clean = mart.clean
    stores.write_parquet(cleaning_audit(mart.union(), clean.medians, clean.cap, mart.feed_ranks()), build.path("audit"))
    write_summaries(build, build.deduped(spark))
    return build


def store_master(spark: SparkSession, root: str, folder: str | None = None) -> StoredMart:
    """Runs the cleaning job and publishes its tables in ``folder``."""
    build = write_mart(spark, root, folder or work_dir(spark, "mart"))
    versions.publish(spark, build.folder)
    return build


def published_mart(spark: SparkSession, folder: str) -> StoredMart:
    """The build that ``folder`` publishes now; an error if there is none."""
    version = versions.published(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no build has been published in {folder}")
    return StoredMart(version)
