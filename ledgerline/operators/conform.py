"""Conforming raw feeds to the canonical table and stacking them.

Each feed has its own column names and date layout. Conforming renames the
business columns, turns missing-value tokens and NaN into NULL, parses the
date text with the feed's pattern (strict feeds fail on a malformed date,
lenient ones give NULL) and title-cases the columns the spec names. All of it
is per-row column expressions: no shuffle, and Catalyst prunes whatever a
later step does not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ledgerline.functions.dates import parse_date_sql
from ledgerline.functions.text import null_if_nan_sql, null_if_token_sql, sql_ident, title_case_sql
from ledgerline.schema import CANONICAL_TYPES, CONFORMED_COLUMNS, LANDING_TYPES
from ledgerline.sources.tables import FeedSpec


def conform_sql(raw: DataFrame, spec: FeedSpec, canonical: str) -> str:
    """Spark SQL expression for one canonical column of a conformed feed row."""
    dtype = CANONICAL_TYPES[canonical]
    src = spec.source_of.get(canonical)
    type_sql = dtype.simpleString()
    if src is None or src not in raw.columns:
        return f"CAST(NULL AS {type_sql})"
    col = sql_ident(src)
    if canonical == "date":
        return parse_date_sql(f"CAST({col} AS STRING)", spec.date_pattern, spec.lenient_dates, what=f"{spec.feed}.{src}")
    if isinstance(dtype, T.StringType):
        value = null_if_token_sql(f"CAST({col} AS STRING)")
        if canonical in spec.title_case_columns:
            value = title_case_sql(f"({value})")
        return value
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return null_if_nan_sql(f"CAST({col} AS DOUBLE)")
    return f"CAST({col} AS {type_sql})"


def conform_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Canonical columns, the feed's rank as ``source_rank`` and the landing columns.

    One output row per input row; repeated rows stay. Extra columns of
    ``raw`` whose names start with an underscore (row identity) pass through.
    """
    exprs = [f"{conform_sql(raw, spec, c)} AS {c}" for c in CANONICAL_TYPES]
    exprs.append(f"CAST({int(spec.feed_rank)} AS INT) AS source_rank")
    for c, t in LANDING_TYPES.items():
        exprs.append(sql_ident(c) if c in raw.columns else f"CAST(NULL AS {t.simpleString()}) AS {c}")
    exprs += [sql_ident(c) for c in raw.columns if c.startswith("_")]
    return raw.selectExpr(*exprs)


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing from a frame becomes NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).select(
        *CONFORMED_COLUMNS, *[c for c in frames[0].columns if c.startswith("_")]
    )
