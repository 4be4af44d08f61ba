"""Canonical column names, types and constants shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 business columns every feed is conformed to, in canonical order.
CANONICAL_TYPES: dict[str, T.DataType] = {
    "transaction_id": T.StringType(),
    "date": T.DateType(),
    "product_name": T.StringType(),
    "category": T.StringType(),
    "region": T.StringType(),
    "channel": T.StringType(),
    "quantity": T.LongType(),
    "unit_price": T.DoubleType(),
    "revenue": T.DoubleType(),
    "payment_method": T.StringType(),
    "customer_id": T.StringType(),
    "discount_pct": T.DoubleType(),
    "is_returned": T.IntegerType(),
}
CANONICAL_COLUMNS: list[str] = list(CANONICAL_TYPES)

# Type of each canonical column as it is stored in a raw feed (dates arrive as text).
RAW_TYPES: dict[str, T.DataType] = {**CANONICAL_TYPES, "date": T.StringType()}

# Landing columns every feed row carries: the delivered file, its line, and when it landed.
LANDING_TYPES: dict[str, T.DataType] = {
    "batch_id": T.LongType(),
    "line_no": T.IntegerType(),
    "loaded_at": T.TimestampNTZType(),
}
LANDING_COLUMNS: list[str] = list(LANDING_TYPES)

# Order that decides which delivery of a transaction is "first": feed, landing time, file, line.
ORDER_KEYS: list[str] = ["source_rank", "loaded_at", "batch_id", "line_no"]

CONFORMED_COLUMNS: list[str] = CANONICAL_COLUMNS + ["source_rank"] + LANDING_COLUMNS
CONFORMED_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in CANONICAL_TYPES.items()]
    + [T.StructField("source_rank", T.IntegerType())]
    + [T.StructField(c, t) for c, t in LANDING_TYPES.items()]
)

CALENDAR_TYPES: dict[str, T.DataType] = {
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "quarter": T.IntegerType(),
    "month_name": T.StringType(),
    "week": T.IntegerType(),
}
MASTER_COLUMNS: list[str] = CANONICAL_COLUMNS + list(CALENDAR_TYPES)
MASTER_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in CANONICAL_TYPES.items()]
    + [T.StructField(c, t) for c, t in CALENDAR_TYPES.items()]
)

# Text values read as missing: the default missing-value markers of common CSV readers.
NULL_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Columns the KPIs cannot do without.
REQUIRED_COLUMNS: list[str] = ["transaction_id", "date", "category", "revenue", "region", "quarter"]

# Regions the synthetic generator draws from.
REGIONS: list[str] = ["North", "South", "East", "West", "Central"]

# Names of the three feed tables, in the order they are combined.
FEEDS: list[str] = ["online_orders", "retail_sales", "wholesale_invoices"]
