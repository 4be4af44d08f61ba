"""Data-quality checks on the master table.

Each check returns rows ``(check, subject, observed, passed)`` and never
raises; ``quality_gate`` unions them and can fail the job afterwards. All
row-level checks of one table fuse into a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numeric import MONEY_TYPE, round_half_even
from ledgerline.operators.kpi import quarter_growth
from ledgerline.schema import REQUIRED_COLUMNS

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

NOT_NULL_COLUMNS = ("date", "revenue", "category", "region")
# The checks whose rows make up the quality gate.
GATE_CHECKS = ("min_rows", "not_null", "positive", "q4_growth")


class QualityGateError(RuntimeError):
    """Raised by ``quality_gate`` when a check fails and failing is requested."""


def _rows(agg: DataFrame, specs: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """One check row per (check, subject, observed, passed) expression over a one-row frame."""
    structs = [
        F.struct(F.lit(c).alias("check"), F.lit(s).alias("subject"), o.cast("double").alias("observed"),
                 F.coalesce(p, F.lit(False)).alias("passed"))
        for c, s, o, p in specs
    ]
    return agg.select(F.inline(F.array(*structs)))


# Aggregates over the table, and check rows (check, subject, observed, passed) over their results.
Check = tuple[list[Column], list[tuple[str, str, Column, Column]]]


def _checked(master: DataFrame, *checks: Check) -> DataFrame:
    """The rows of several checks from one aggregation of the table."""
    return _rows(master.agg(*[a for aggs, _ in checks for a in aggs]), [row for _, rows in checks for row in rows])


def _min_rows(min_rows: int) -> Check:
    return [F.count(F.lit(1)).alias("_n")], [("min_rows", "rows", F.col("_n"), F.col("_n") >= min_rows)]


def _null(c: str, dtype: T.DataType) -> Column:
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _not_null(master: DataFrame, columns: tuple[str, ...]) -> Check:
    types = {f.name: f.dataType for f in master.schema.fields}
    aggs = [F.count_if(_null(c, types[c])).alias(f"_n_{c}") for c in columns]
    return aggs, [("not_null", c, F.col(f"_n_{c}"), F.col(f"_n_{c}") == 0) for c in columns]


def _positive(column: str) -> Check:
    c = F.col(column)
    aggs = [F.count_if(c.isNull() | F.isnan(c) | (c <= 0)).alias("_bad")]
    return aggs, [("positive", column, F.col("_bad"), F.col("_bad") == 0)]


def check_min_rows(master: DataFrame, min_rows: int = 10_000) -> DataFrame:
    return _checked(master, _min_rows(min_rows))


def check_not_null(master: DataFrame, columns: tuple[str, ...] = NOT_NULL_COLUMNS) -> DataFrame:
    return _checked(master, _not_null(master, columns))


def check_positive(master: DataFrame, column: str = "revenue") -> DataFrame:
    return _checked(master, _positive(column))


def check_growth(master: DataFrame) -> DataFrame:
    g = quarter_growth(master)
    growth = F.col("q4_vs_q3_growth_pct")
    return _rows(g, [("q4_growth", "q4_vs_q3_growth_pct", growth, growth > 0)])


def check_required_columns(master: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Reads only the schema."""
    spark = master.sparkSession
    names = set(master.columns)
    rows = [("required_column", c, 1.0 if c in names else 0.0, c in names) for c in (required or REQUIRED_COLUMNS)]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def check_allowed_values(master: DataFrame, column: str = "quarter", allowed: tuple = (1, 2, 3, 4)) -> DataFrame:
    c = F.col(column)
    agg = master.agg(F.count_if(c.isNull() | ~c.isin(*allowed)).alias("_bad"))
    return _rows(agg, [("allowed_values", column, F.col("_bad"), F.col("_bad") == 0)])


def check_unique_key(master: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows minus distinct keys, NULL counted as one key (a distributed distinct count)."""
    keys = master.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    agg = keys.agg((F.sum("_c") - F.count(F.lit(1))).alias("_dup"))
    agg = agg.select(F.coalesce(F.col("_dup"), F.lit(0)).alias("_dup"))
    return _rows(agg, [("unique_key", key, F.col("_dup"), F.col("_dup") == 0)])


def check_reconciliation(master: DataFrame) -> DataFrame:
    """Rounded category shares sum to about 100; channel sums match total revenue."""
    revenue = F.sum(F.col("revenue").cast(MONEY_TYPE))
    groups = master.groupBy("category", F.col("channel").isNotNull().alias("_channel")).agg(revenue.alias("_r"))
    # One row per category from here on.
    cats = groups.groupBy("category").agg(F.sum("_r").alias("_r"), F.sum(F.when(F.col("_channel"), F.col("_r"))).alias("_ch"))
    known = F.when(F.col("category").isNotNull(), F.col("_r")).cast("double")
    share = round_half_even(F.try_divide(known, F.sum(known).over(Window.partitionBy())) * 100, 1)
    sums = cats.withColumn("_s", share).agg(
        F.sum("_s").alias("_share"), F.sum("_ch").cast("double").alias("_ch"), F.sum("_r").cast("double").alias("_all")
    )
    diff = F.try_divide(F.abs(F.coalesce(F.col("_ch"), F.lit(0.0)) - F.col("_all")), F.abs(F.col("_all")))
    return _rows(
        sums,
        [
            ("reconciliation", "category_share_sum", F.col("_share"), F.abs(F.col("_share") - 100) < 0.5),
            ("reconciliation", "channel_total", diff, diff <= 1e-6),
        ],
    )


def growth_check_row(spark: SparkSession, growth: float | None) -> DataFrame:
    """The growth check for a figure read from a stored report (NULL fails)."""
    passed = growth is not None and growth > 0
    value = None if growth is None else float(growth)
    return spark.createDataFrame([("q4_growth", "q4_vs_q3_growth_pct", value, passed)], CHECK_SCHEMA)


def quality_gate(master: DataFrame, growth: DataFrame | None = None, min_rows: int = 10_000,
                 fail_on_error: bool = True) -> DataFrame:
    """Minimum rows, key nulls, positive revenue and Q4 growth: all seven rows, always.

    ``growth`` is the growth check row taken from a stored report; without it
    the growth is computed from the master. With ``fail_on_error`` the rows
    are computed first and a ``QualityGateError`` naming the failed checks is
    raised afterwards.
    """
    growth = growth if growth is not None else check_growth(master)
    gate = _checked(master, _min_rows(min_rows), _not_null(master, NOT_NULL_COLUMNS), _positive("revenue")).unionByName(growth)
    if not fail_on_error:
        return gate
    rows = gate.collect()
    failed = [f"{r['check']}:{r['subject']}" for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError("quality checks failed: " + ", ".join(failed))
    return master.sparkSession.createDataFrame(rows, CHECK_SCHEMA)
