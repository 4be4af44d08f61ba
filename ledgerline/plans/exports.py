"""Jobs that store the master, its report and its partitioned copy, and read them back.

Each takes the folder to store in, by default a new one. A later run into the
same folder replaces what readers get (see ``ledgerline.sources.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numeric import money_sum
from ledgerline.operators import report as R
from ledgerline.operators.quality import GATE_CHECKS
from ledgerline.plans.builds import store_master, write_mart
from ledgerline.plans.mart import SalesMart, work_dir
from ledgerline.plans.quality import stored_quality_gate
from ledgerline.sources import stores, versions


def build_master(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load, conform, union and clean the feeds; store the tables; return the stored master."""
    return store_master(spark, root, folder).master(spark)


def master_csv_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the master as headed CSV (replacing any earlier export) and return what was written."""
    path = versions.new_version(spark, folder or work_dir(spark, "master_csv"))
    stores.write_master_csv(SalesMart(spark, root).master, path)
    versions.publish(spark, path)
    return stores.read_master_csv(spark, path)


def master_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read a master CSV export back by header name with the master schema."""
    path = work_dir(spark, "master_csv")
    stores.write_master_csv(SalesMart(spark, root).master, path)
    return stores.read_master_csv(spark, path)


def kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """Every KPI in one nested row."""
    return R.kpi_report(SalesMart(spark, root).deduped)


def report_json_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the KPI report as JSON and return it read back with the declared schema."""
    path = versions.new_version(spark, folder or work_dir(spark, "report"))
    stores.write_report_json(kpi_report(spark, root), path)
    versions.publish(spark, path)
    return stores.read_report_json(spark, path, R.REPORT_SCHEMA)


def report_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read a written KPI report back and flatten its headline fields."""
    path = work_dir(spark, "report")
    stores.write_report_json(kpi_report(spark, root), path)
    return R.report_headline(stores.read_report_json(spark, path, R.REPORT_SCHEMA))


def master_partitioned_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the master partitioned by year and quarter; rows and revenue per partition written."""
    path = versions.new_version(spark, folder or work_dir(spark, "master_by_quarter"))
    stores.write_partitioned(SalesMart(spark, root).master, path, ["year", "quarter"])
    versions.publish(spark, path)
    stored = spark.read.parquet(path)
    return (
        stored.groupBy("year", "quarter")
        .agg(F.count(F.lit(1)).alias("rows"), money_sum(F.col("revenue")).alias("revenue"))
        .select(F.col("year").cast("int"), F.col("quarter").cast("int"), "rows", "revenue")
        .orderBy("year", "quarter")
    )


def publish_master(
    spark: SparkSession, root: str, folder: str | None = None, blocking: tuple[str, ...] = GATE_CHECKS, min_rows: int = 10_000
) -> DataFrame:
    """Store a new master and report, run the quality gate on them, and publish both if the ``blocking`` checks pass.

    Otherwise readers of ``folder`` keep the version published before. Returns
    one row: the new master's rows, the failed checks and whether it was published.
    """
    build = write_mart(spark, root, folder or work_dir(spark, "published_master"))
    checks = stored_quality_gate(spark, build, fail_on_error=False, min_rows=min_rows).collect()
    passed = all(c["passed"] for c in checks if c["check"] in blocking)
    if passed:
        versions.publish(spark, build.folder)
    rows = next(int(c["observed"]) for c in checks if c["check"] == "min_rows")
    failed = sorted(f"{c['check']}:{c['subject']}" for c in checks if not c["passed"])
    return spark.createDataFrame([(rows, failed, passed)], "rows bigint, failed_checks array<string>, published boolean")
