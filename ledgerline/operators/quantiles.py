"""Exact and approximate quantiles that scale to very large groups.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, so a category holding a third of a 100 TB table would have to fit in
one task. ``exact_quantiles`` instead narrows a bracket around the wanted
ranks and only ever holds the values inside it:

1. One pass computes, per group, the count, min, max and a mergeable quantile
   sketch (``percentile_approx``) just below and above ``q``. Its rank error
   is bounded, so the two sketch values bracket the wanted order statistics
   with about ``10 n / accuracy`` values between them.
2. While a bracket still holds more than ``max_candidates`` values, a pass
   counts the values per bucket of an equal-width histogram over the bracket
   (plus the count below and above it) and shrinks the bracket to the
   bucket(s) holding the wanted ranks. Each bucket remembers its true min and
   max, so brackets stay exact however the doubles round.
3. A final pass groups the values inside the bracket by value, counts the
   values below it, and walks the cumulative counts to the two order
   statistics around ``h = q (n - 1)``, interpolating linearly between them.

Every pass is a distributed aggregation with map-side combining; the windows
run over at most ``max_candidates`` distinct values (or histogram buckets) per
group. Per-group state has one row per group and is stored between passes in the
session's shared folder, however many groups there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.shared import stored


def attach(big: DataFrame, small: DataFrame, by: list[str]) -> DataFrame:
    """Join per-group columns of ``small`` onto ``big`` by the group keys (NULL matches NULL).

    ``small`` is a stored table, so Spark knows its bytes and picks the join.
    Without keys it has one row.
    """
    if not by:
        return big.crossJoin(small)
    renamed = small.select(*[F.col(c).alias(f"_key_{c}") for c in by], *[c for c in small.columns if c not in by])
    cond = [big[c].eqNullSafe(renamed[f"_key_{c}"]) for c in by]
    return big.join(renamed, on=cond, how="inner").drop(*[f"_key_{c}" for c in by])


def _values(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    v = F.col(value).cast("double")
    return df.select(*[F.col(c) for c in by], v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))


_STATE = ["n", "_k1", "_k2", "_frac", "_mn", "_mx"]


def _covers(rank: Column) -> Column:
    return (F.col("_cum") - F.col("_c") <= rank) & (rank < F.col("_cum"))


def _tag() -> Column:
    return F.when(F.col("_v") < F.col("_lo"), -1).when(F.col("_v") > F.col("_hi"), 1).otherwise(0)


def _cumulate(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_cum", F.sum("_c").over(w))


def _refine(values: DataFrame, state: DataFrame, by: list[str], buckets: int) -> DataFrame:
    """One histogram pass: shrink each bracket to the buckets holding ranks k1 and k2."""
    j = attach(values, state, by)
    width = F.col("_hi") - F.col("_lo")
    tag = _tag()
    bucket = F.when((tag != 0) | (width <= 0), F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / width * buckets), F.lit(buckets - 1))
    )
    hist = (
        j.withColumn("_tag", tag)
        .withColumn("_b", bucket.cast("long"))
        .groupBy(*by, *_STATE, "_tag", "_b")
        .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
    )
    hist = _cumulate(hist, by, ["_tag", "_b"])
    k1, k2 = F.col("_k1"), F.col("_k2")
    per = hist.groupBy(*by, *_STATE).agg(
        F.max(F.when(_covers(k1) & (F.col("_tag") == 0), F.col("_bmin"))).alias("_nlo"),
        F.max(F.when(_covers(k2) & (F.col("_tag") == 0), F.col("_bmax"))).alias("_nhi"),
        F.max(F.when(_covers(k1), F.col("_cum") - F.col("_c"))).alias("_start"),
        F.max(F.when(_covers(k2), F.col("_cum"))).alias("_end"),
    )
    ok = F.col("_nlo").isNotNull() & F.col("_nhi").isNotNull()
    out = per.select(
        *by,
        *_STATE,
        F.when(ok, F.col("_nlo")).otherwise(F.col("_mn")).alias("_lo"),
        F.when(ok, F.col("_nhi")).otherwise(F.col("_mx")).alias("_hi"),
        F.when(ok, F.col("_end") - F.col("_start")).otherwise(F.col("n")).alias("_inside"),
    )
    return out


def _between(x1: Column, x2: Column, frac: Column) -> Column:
    """Linear interpolation between two neighbouring values; an even median is their mean."""
    return F.when(frac == 0, x1).when(frac == 0.5, (x1 + x2) / 2).otherwise(x1 + frac * (x2 - x1))


def _pick(values: DataFrame, state: DataFrame, by: list[str]) -> DataFrame:
    """Final pass: exact order statistics k1, k2 from the values inside each bracket."""
    j = attach(values, state, by)
    tag = _tag()
    counted = (
        j.withColumn("_tag", tag)
        .withColumn("_key", F.when(tag == 0, F.col("_v")))
        .groupBy(*by, *_STATE, "_tag", "_key")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    counted = _cumulate(counted, by, ["_tag", "_key"])
    k1, k2 = F.col("_k1"), F.col("_k2")
    per = counted.groupBy(*by, *_STATE).agg(
        F.max(F.when(_covers(k1) & (F.col("_tag") == 0), F.col("_key"))).alias("_x1"),
        F.max(F.when(_covers(k2) & (F.col("_tag") == 0), F.col("_key"))).alias("_x2"),
    )
    x1, x2 = F.col("_x1"), F.col("_x2")
    q = _between(x1, x2, F.col("_frac"))
    ok = (x1.isNotNull() & x2.isNotNull()).alias("_ok")
    return per.select(*by, *_STATE, ok, q.alias("quantile"))


def _narrow(values: DataFrame, state: DataFrame, by: list[str], max_candidates: int, buckets: int) -> DataFrame:
    """Histogram passes until no open bracket holds more than ``max_candidates`` values; each pass shrinks all of them."""
    while True:
        worst = state.agg(F.max(F.when(F.col("_lo") < F.col("_hi"), F.col("_inside")))).first()[0]
        if worst is None or worst <= max_candidates:
            return state
        state = stored(_refine(values, state, by, buckets), "quantile-state")


def exact_quantiles(
    df: DataFrame,
    value: str,
    q: float,
    by: list[str] | tuple[str, ...] = (),
    *,
    accuracy: int = 10_000,
    max_candidates: int = 1_000_000,
    buckets: int = 4096,
    direct_limit: int | None = None,
) -> DataFrame:
    """Exact, linearly interpolated ``q`` quantile of ``value`` per group.

    Non-null, non-NaN values only. Output: the group columns, ``n`` (values
    counted, repeats included) and ``quantile``; groups without values are
    absent. With the values sorted x0..x(n-1) and h = q (n - 1), the result is
    x(floor h) + (h - floor h) (x(floor h + 1) - x(floor h)); an even median is
    the mean of the two middle values.

    Groups of at most ``direct_limit`` values (default ``2 * accuracy``, where
    the sketch margin may be under one rank) start from their full range; larger
    groups start from the sketch bracket.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError(f"quantile must lie in [0, 1], got {q}")
    by = list(by)
    values = _values(df, value, by)
    lo_f, hi_f = max(0.0, q - 4.0 / accuracy), min(1.0, q + 4.0 / accuracy)
    stats = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("_mn"),
        F.max("_v").alias("_mx"),
        F.percentile_approx("_v", [lo_f, hi_f], accuracy).alias("_pa"),
    ).where(F.col("n") > 0)
    n = F.col("n")
    h = F.lit(float(q)) * (n - 1)
    k1 = F.floor(h).cast("long")
    limit = min(max_candidates, 2 * accuracy if direct_limit is None else direct_limit)
    small = n <= F.lit(limit)
    spread = math.ceil((hi_f - lo_f + 2.0 / accuracy) * 1e6) / 1e6
    state = stored(
        stats.select(
            *by,
            n,
            k1.alias("_k1"),
            F.least(k1 + 1, n - 1).alias("_k2"),
            (h - k1).alias("_frac"),
            F.col("_mn"),
            F.col("_mx"),
            F.when(small, F.col("_mn")).otherwise(F.col("_pa")[0]).alias("_lo"),
            F.when(small, F.col("_mx")).otherwise(F.col("_pa")[1]).alias("_hi"),
            F.when(small, n).otherwise(F.ceil(n * F.lit(spread)) + 2).cast("long").alias("_inside"),
        ),
        "quantile-state",
    )
    state = _narrow(values, state, by, max_candidates, buckets)
    picked = stored(_pick(values, state, by), "quantiles")
    if picked.where(~F.col("_ok")).limit(1).count():
        # A sketch bracket missed its ranks (possible only for tiny groups or
        # adversarial inputs): restart those groups from their full range.
        retry = picked.where(~F.col("_ok")).select(
            *by, *_STATE, F.col("_mn").alias("_lo"), F.col("_mx").alias("_hi"), F.col("n").alias("_inside"))
        retry = _narrow(values, stored(retry, "quantile-state"), by, max_candidates, buckets)
        picked = picked.where(F.col("_ok")).unionByName(stored(_pick(values, retry, by), "quantiles"))
    return picked.select(*by, F.col("n").cast("long").alias("n"), F.col("quantile"))


def exact_quantile_value(df: DataFrame, value: str, q: float, **kw) -> tuple[int, float | None]:
    """(n, quantile) over all rows; quantile is None when there are no values."""
    row = exact_quantiles(df, value, q, **kw).first()
    if row is None:
        return 0, None
    return int(row["n"]), float(row["quantile"])


def count_values(df: DataFrame, value: str, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """How often each value occurs per group: group columns, ``value`` (NULL for missing ones) and ``n``.

    Counts of parts of a table add up to those of the whole, so quantiles can
    follow a growing table without reading its earlier rows.
    """
    v = F.col(value).cast("double")
    return df.groupBy(*by, F.when(~F.isnan(v), v).alias(value)).agg(F.count(F.lit(1)).alias("n"))


def counted_quantiles(counts: DataFrame, value: str, q: float, by: list[str] | tuple[str, ...] = (), width: float = 64.0) -> DataFrame:
    """The result of ``exact_quantiles``, from counts as ``count_values`` gives them.

    Counts are first added up over ranges of ``width``; single values are ordered
    only in the one or two ranges that hold the wanted ranks.
    """
    keys = [*by, "_all"]
    known = counts.where(F.col(value).isNotNull()).select(*by, F.lit(0).alias("_all"), F.col(value).alias("_v"), "n", F.floor(F.col(value) / width).alias("_range"))
    ranges = known.groupBy(*keys, "_range").agg(F.sum("n").alias("_c"))
    upto = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumns({"_cum": F.sum("_c").over(upto), "_n": F.sum("_c").over(Window.partitionBy(*keys))})
    h = F.lit(float(q)) * (F.col("_n") - 1)
    k1 = F.floor(h).cast("long")
    ranges = ranges.withColumns({"_k1": k1, "_k2": F.least(k1 + 1, F.col("_n") - 1), "_frac": h - k1})
    wanted = ranges.where((F.col("_cum") - F.col("_c") <= F.col("_k2")) & (F.col("_k1") < F.col("_cum")))
    wanted = wanted.select(*[F.col(c).alias(f"_key{c}") for c in [*keys, "_range"]], (F.col("_cum") - F.col("_c")).alias("_before"), "_n", "_k1", "_k2", "_frac")
    same = [F.col(c).eqNullSafe(F.col(f"_key{c}")) for c in [*keys, "_range"]]
    upto = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = known.join(wanted, same).withColumn("_cum", F.col("_before") + F.sum("n").over(upto)).withColumn("_c", F.col("n"))
    at = [F.max(F.when(_covers(F.col(k)), F.col("_v"))).alias(x) for k, x in (("_k1", "_x1"), ("_k2", "_x2"))]
    picked = near.groupBy(*keys, "_n", "_frac").agg(*at)
    return picked.select(*by, F.col("_n").alias("n"), _between(F.col("_x1"), F.col("_x2"), F.col("_frac")).alias("quantile"))


def approx_quantiles(df: DataFrame, value: str, q: float, by: list[str] | tuple[str, ...] = (),
                     eps: float = 1e-4) -> DataFrame:
    """One-pass sketch quantile per group with rank error at most ``eps * n``.

    Output: group columns, ``n`` and ``approx`` (one of the input values).
    ``percentile_approx`` guarantees a relative rank error of 1/accuracy; the
    accuracy is set to twice 1/eps to keep a margin.
    """
    by = list(by)
    accuracy = max(1, int(math.ceil(2.0 / eps)))
    return (
        _values(df, value, by)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", float(q), accuracy).alias("approx"))
        .where(F.col("n") > 0)
    )
