"""Significance tests and correlations, from one aggregation of moments.

Samples are never collected: each test needs only the group sizes, means and
population variances, which Spark aggregates in one pass (partial moments
merge exactly). The p-value is evaluated on the aggregated row in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import round_half_even
from ledgerline.functions.stats import student_t_two_sided_p

SIGNIFICANCE = 0.05
EFFECT_THRESHOLD = 0.2


def _moments(in_group: Column) -> list[Column]:
    rev = F.col("revenue")
    rest = ~in_group
    return [
        F.count(F.when(in_group, rev)).alias("n_q4"),
        F.avg(F.when(in_group, rev)).alias("_m1"),
        F.var_pop(F.when(in_group, rev)).alias("_v1"),
        F.count(F.when(rest, rev)).alias("n_rest"),
        F.avg(F.when(rest, rev)).alias("_m2"),
        F.var_pop(F.when(rest, rev)).alias("_v2"),
    ]


def _q4() -> Column:
    return F.coalesce(F.col("quarter") == 4, F.lit(False))


def _t_columns(ddof: int = 0) -> list[Column]:
    n1, n2 = F.col("n_q4").cast("double"), F.col("n_rest").cast("double")
    m1, m2, v1, v2 = F.col("_m1"), F.col("_m2"), F.col("_v1"), F.col("_v2")
    df = n1 + n2 - 2
    pooled = (n1 * v1 + n2 * v2) / df
    se = F.sqrt(pooled * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    defined = (n1 > 0) & (n2 > 0) & (df >= 1) & (pooled > 0)
    t = F.when(defined, (m1 - m2) / se)
    p = F.when(defined, student_t_two_sided_p(t, df))
    if ddof == 0:
        # Population variances weighted by n - 1: the effect size this report has always used.
        d_var = ((n1 - 1) * v1 + (n2 - 1) * v2) / df
    else:
        d_var = (n1 * v1 + n2 * v2) / df
    d_defined = (n1 > 0) & (n2 > 0) & (n1 + n2 >= 3) & (d_var > 0)
    d = F.when(d_defined, (m1 - m2) / F.sqrt(d_var))
    return [
        round_half_even(t, 4).alias("t_statistic"),
        round_half_even(p, 6).alias("p_value"),
        F.coalesce(p < SIGNIFICANCE, F.lit(False)).alias("significant"),
        round_half_even(d, 4).alias("cohens_d"),
        F.when(d.isNotNull(), F.when(F.abs(d) > EFFECT_THRESHOLD, F.lit("significant")).otherwise(F.lit("weak"))).alias(
            "effect_label"
        ),
    ]


def q4_tests(master: DataFrame, by: list[str] | None = None, ddof: int = 0) -> DataFrame:
    """Pooled two-sided t-test and Cohen's d of Q4 revenue against the other quarters.

    Columns: group keys, n_q4, n_rest, t_statistic, p_value, significant,
    cohens_d, effect_label. ``ddof=1`` gives the textbook d (sample variances).
    """
    by = list(by or [])
    src = master.where(F.col(by[0]).isNotNull()) if by else master
    return judge_moments(src.groupBy(*by).agg(*_moments(_q4())), by, ddof)


def judge_moments(moments: DataFrame, by: list[str] | None = None, ddof: int = 0) -> DataFrame:
    """The tests of ``q4_tests`` from rows (``by``, n_q4, _m1, _v1, n_rest, _m2, _v2): sizes, means and population variances."""
    return moments.select(*(by or []), "n_q4", "n_rest", *_t_columns(ddof))


def two_sample_ttest(master: DataFrame) -> DataFrame:
    return q4_tests(master).select("n_q4", "n_rest", "t_statistic", "p_value", "significant")


def effect_size(master: DataFrame, ddof: int = 0) -> DataFrame:
    return q4_tests(master, ddof=ddof).select("cohens_d", "effect_label")


def ttest_by_category(master: DataFrame) -> DataFrame:
    return q4_tests(master, by=["category"]).select(
        "category", "n_q4", "n_rest", "t_statistic", "p_value", "significant", "cohens_d"
    ).orderBy("category")


CORRELATION_VARIABLES = ("quantity", "unit_price", "discount_pct")


def revenue_correlation(master: DataFrame, variables: tuple[str, ...] = CORRELATION_VARIABLES) -> DataFrame:
    """Sample Pearson correlation of revenue with each variable over their non-null pairs."""
    rev = F.col("revenue")
    aggs = []
    for v in variables:
        x = F.col(v).cast("double")
        both = rev.isNotNull() & x.isNotNull()
        y_m, x_m = F.when(both, rev), F.when(both, x)
        aggs.append(F.count_if(both).alias(f"_n_{v}"))
        # Spark's corr raises on zero variance under ANSI; the ratio of moments yields NULL instead.
        aggs.append(F.try_divide(F.covar_pop(y_m, x_m), F.stddev_pop(y_m) * F.stddev_pop(x_m)).alias(f"_r_{v}"))
    row = master.agg(*aggs)
    pairs = F.inline(
        F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"_n_{v}").alias("pairs"), F.col(f"_r_{v}").alias("_r")) for v in variables])
    )
    out = row.select(pairs)
    r = F.col("_r")
    ok = (F.col("pairs") >= 2) & r.isNotNull() & ~F.isnan(r)
    return out.select("variable", F.col("pairs").cast("long"), round_half_even(F.when(ok, r), 4).alias("pearson_r"))
