"""Rounding, exact money sums and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue carries at most 2 decimals, imputed medians 3; 4 keeps sums exact.
MONEY_TYPE = "decimal(18,4)"


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Half to even on the decimal value that the double stands for, so 1.005 is a tie.

    Values that no decimal(38,12) holds (NaN, infinities, beyond 1e26) are rounded scaled.
    """
    exact = F.bround(col.cast("double").try_cast("decimal(38,12)"), digits).cast("double")
    return F.coalesce(exact, round_scaled(col, digits))


def round_scaled(col: Column, digits: int = 2) -> Column:
    """Scale the double, round half to even, unscale: what NumPy does with floats."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def money_sum(col: Column) -> Column:
    """Exact sum of money amounts, returned as a double.

    Summing doubles depends on the order of the additions, so half-cent totals
    could round either way depending on partitioning; a decimal sum does not.
    A sum over no rows is NULL.
    """
    return F.sum(col.cast(MONEY_TYPE)).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no division-by-zero error)."""
    return F.try_divide(num, den)


def pct(num: Column, den: Column) -> Column:
    """num / den * 100, NULL when den is 0."""
    return safe_div(num, den) * F.lit(100.0)


def growth_pct(current: Column, previous: Column) -> Column:
    """(current / previous - 1) * 100, NULL when previous is 0 or missing."""
    return (safe_div(current, previous) - F.lit(1.0)) * F.lit(100.0)
