"""Data-quality jobs over the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality as Q
from ledgerline.plans.builds import StoredMart, published_mart, store_master
from ledgerline.plans.mart import SalesMart


def check_min_rows(spark: SparkSession, root: str, min_rows: int = 10_000) -> DataFrame:
    return Q.check_min_rows(SalesMart(spark, root).master, min_rows)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(SalesMart(spark, root).master)


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_positive(SalesMart(spark, root).master)


def check_growth(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_growth(SalesMart(spark, root).master)


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Judges the schema that the stored table's own files have."""
    return Q.check_required_columns(spark.read.parquet(SalesMart(spark, root).stored_deduped_path()))


def check_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_allowed_values(SalesMart(spark, root).master)


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique_key(SalesMart(spark, root).master)


def check_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_reconciliation(SalesMart(spark, root).master)


def stored_quality_gate(spark: SparkSession, build: StoredMart, fail_on_error: bool = True, min_rows: int = 10_000) -> DataFrame:
    """The gate after a run: checks a build's master and the growth in its report, and builds neither.

    With ``fail_on_error`` a failed check raises ``QualityGateError`` after
    the rows are computed.
    """
    row = build.report(spark).select("quarterly.q4_vs_q3_growth_pct").first()
    growth = Q.growth_check_row(spark, row[0] if row is not None else None)
    return Q.quality_gate(build.master(spark), growth, min_rows, fail_on_error=fail_on_error)


def quality_gate_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The gate's seven check rows, without failing the job, on the build published in ``folder``.

    Without a folder they are those of a new build of ``root``.
    """
    build = published_mart(spark, folder) if folder else store_master(spark, root)
    return stored_quality_gate(spark, build, fail_on_error=False)
