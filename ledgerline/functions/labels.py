"""Display labels for dashboard tables.

Values are rounded half to even before formatting: Java's ``%.2f`` rounds
half up, so formatting an unrounded value could disagree with the figures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.numeric import round_half_even


def fixed(col: Column, digits: int) -> Column:
    """Value rounded half to even and written with exactly ``digits`` decimals."""
    return F.format_string(f"%.{digits}f", round_half_even(col, digits))


def millions_label(col: Column, digits: int = 2) -> Column:
    """'$1.23M' from an amount in dollars (scaled once)."""
    return F.concat(F.lit("$"), fixed(col / F.lit(1e6), digits), F.lit("M"))


def dollars_label(col: Column) -> Column:
    """'$1,235': whole dollars with thousands separators."""
    return F.concat(F.lit("$"), F.format_number(round_half_even(col, 0), 0))


def count_label(col: Column) -> Column:
    """'14,118': an integer with thousands separators."""
    return F.format_number(col.cast("double"), 0)


def shortest(col: Column) -> Column:
    """Shortest decimal form with at least one decimal ('5.5', '23.0')."""
    return col.cast("double").cast("string")


def percent_label(col: Column) -> Column:
    """'5.5%'."""
    return F.concat(shortest(col), F.lit("%"))


def signed_percent_label(col: Column) -> Column:
    """'+23.0%' or '-3.2%': the real sign, a plus for zero and gains."""
    return F.concat(F.when(col >= 0, F.lit("+")).otherwise(F.lit("")), shortest(col + F.lit(0.0)), F.lit("%"))


def signed_whole_percent_label(col: Column) -> Column:
    """'+23%', '-3%', '+0%': rounded half to even to a whole number."""
    whole = round_half_even(col, 0).cast("long")
    return F.concat(F.when(whole >= 0, F.lit("+")).otherwise(F.lit("")), whole.cast("string"), F.lit("%"))
