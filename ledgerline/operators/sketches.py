"""Approximate distinct counts and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(master: DataFrame, key: str = "channel", value: str = "customer_id", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per non-null ``key`` plus one overall row (key NULL).

    One pass: ``rollup`` merges the per-key sketches into the overall one.
    """
    g = master.rollup(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(value, rsd).alias(f"approx_{value.split('_')[0]}s"),
        F.grouping(key).alias("_total"),
    )
    return g.where(F.col(key).isNotNull() | (F.col("_total") == 1)).drop("_total").orderBy(F.col(key).asc_nulls_first())


def heavy_hitters(master: DataFrame, key: str = "customer_id", phi: float = 0.01) -> DataFrame:
    """Keys holding at least ``phi`` of all rows, with their approximate row counts.

    One pass with a frequent-items sketch, whose size doesn't depend on the
    number of keys. Counts are never too low and at most ``phi`` / 10 of all
    rows too high, so no key at or above the threshold is missed.
    """
    # The sketch errs by at most about 3.5 / tracked of all rows; this leaves a tenth of that at phi = 0.01.
    tracked = min(1_000_000, math.ceil(350 / phi))
    most = math.ceil(1.2 / phi) + 1
    sketch = master.agg(F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k({key}, {most}, {tracked})").alias("_top"))
    return (
        sketch.select("_n", F.inline("_top").alias(key, "approx_orders"))
        .where(F.col(key).isNotNull() & (F.col("approx_orders") >= F.lit(phi) * F.col("_n")))
        .select(key, "approx_orders")
        .orderBy(F.desc("approx_orders"), key)
    )
