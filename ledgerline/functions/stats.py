"""Distribution functions evaluated in the JVM.

Spark ships Apache Commons Math; its regularized incomplete beta function gives
Student-t tail probabilities without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _java_double(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("try_reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for a Student t variable with ``df`` degrees of freedom."""
    # The body of the distribution, not its tail: this form stays exact for any number of degrees.
    x = t * t / (df + t * t)
    inner = _java_double("org.apache.commons.math3.special.Beta", "regularizedBeta", x, F.lit(0.5), df / F.lit(2.0))
    return F.when(t.isNull() | df.isNull() | (df < 1), F.lit(None).cast("double")).otherwise(F.lit(1.0) - inner)
