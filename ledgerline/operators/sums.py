"""Sums of sales that add up: every KPI of the report and every dashboard table follows from them.

One row stands for all sales that share a month, category, region, channel and
return flag. Sums of separate sets of sales can be stacked and used as one, so
a new batch needs only its own sums. Money is an exact decimal; the mean and
the squared deviations from it merge without cancelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numeric import MONEY_TYPE
from ledgerline.operators.stats import judge_moments

SUM_KEYS = ["quarter", "month", "month_name", "category", "region", "channel", "is_returned"]
SUMS_SCHEMA = T.StructType([
    T.StructField("quarter", T.IntegerType()), T.StructField("month", T.IntegerType()), T.StructField("month_name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("region", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("is_returned", T.IntegerType()),
    # Revenue in all, rows that have one, their mean and the squared deviations from it.
    T.StructField("revenue", T.DecimalType(28, 4)), T.StructField("revenues", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("deviation", T.DoubleType()),
    T.StructField("sales", T.LongType()), T.StructField("ids", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("quantities", T.LongType()),
])
# Relative to the squared mean: variances below this are rounding errors of equal amounts.
NO_VARIANCE = 1e-28


def sales_sums(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``SUMS_SCHEMA`` rows of sales with calendar columns, kept apart by the columns in ``by`` as well."""
    return rows.groupBy(*by, *SUM_KEYS).agg(
        F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("revenue"),
        F.count("revenue").alias("revenues"),
        F.avg("revenue").alias("mean"),
        (F.var_pop("revenue") * F.count("revenue")).alias("deviation"),
        F.count(F.lit(1)).alias("sales"),
        F.count("transaction_id").alias("ids"),
        F.sum("quantity").alias("quantity"),
        F.count("quantity").alias("quantities"),
    )


def fill_sums(sums: DataFrame, medians: DataFrame) -> DataFrame:
    """The sums that the same sales have once missing revenue is filled with its category's median."""
    filled = sums.join(F.broadcast(medians.select(F.col("category").alias("_of"), "median_revenue")), F.col("category") == F.col("_of"), "left")
    median, known = F.col("median_revenue"), F.col("revenues")
    missing = F.when(median.isNotNull(), F.col("sales") - known).otherwise(0)
    mean = F.coalesce(F.col("mean"), median)
    more = (missing * median.cast(MONEY_TYPE)).cast("decimal(28,4)")
    changed = {
        "revenue": (F.coalesce(F.col("revenue"), F.lit(0)) + more).cast("decimal(28,4)"),
        "revenues": known + missing,
        "mean": mean + (median - mean) * missing / F.col("sales"),
        "deviation": F.coalesce(F.col("deviation"), F.lit(0.0)) + (median - mean) * (median - mean) * known * missing / F.col("sales"),
    }
    return filled.select(*[F.when(missing > 0, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in sums.columns])


def summed_q4_tests(sums: DataFrame) -> DataFrame:
    """The t-test and effect size of fourth-quarter revenue against the other quarters."""
    known = sums.where("revenues > 0").withColumn("_q4", F.coalesce(F.col("quarter") == 4, F.lit(False)))
    group = Window.partitionBy("_q4")
    known = known.withColumn("_n", F.sum("revenues").over(group)).withColumn("_m", F.sum(F.col("mean") * F.col("revenues")).over(group) / F.col("_n"))
    between = (F.col("mean") - F.col("_m")) * (F.col("mean") - F.col("_m")) * F.col("revenues")
    variance = F.sum(F.col("deviation") + between) / F.max("_n")
    noise = F.max(F.col("_m") * F.col("_m")) * NO_VARIANCE
    groups = known.groupBy("_q4").agg(F.max("_n").alias("_n"), F.max("_m").alias("_m"), F.when(variance > noise, variance).otherwise(0.0).alias("_v"))

    def of(column: str, q4: bool) -> Column:
        return F.max(F.when(F.col("_q4") == q4, F.col(column)))

    moments = [F.coalesce(of("_n", True), F.lit(0)).alias("n_q4"), of("_m", True).alias("_m1"), of("_v", True).alias("_v1"),
               F.coalesce(of("_n", False), F.lit(0)).alias("n_rest"), of("_m", False).alias("_m2"), of("_v", False).alias("_v2")]
    return judge_moments(groups.agg(*moments))
