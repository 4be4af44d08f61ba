"""Builders for small conformed and master tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import CONFORMED_SCHEMA, MASTER_COLUMNS, MASTER_SCHEMA

T0 = dt.datetime(2023, 1, 1, 2, 0)


def conformed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Conformed union rows; unspecified columns get harmless defaults."""
    out = []
    for i, r in enumerate(rows):
        base = {
            "transaction_id": f"T{i}", "date": dt.date(2023, 1, 1), "product_name": "Widget", "category": "X",
            "region": "North", "channel": "Online", "quantity": 1, "unit_price": 10.0, "revenue": 10.0,
            "payment_method": "Cash", "customer_id": "C1", "discount_pct": 0.0, "is_returned": 0,
            "source_rank": 0, "batch_id": 1, "line_no": i + 1, "loaded_at": T0,
        }
        base.update(r)
        out.append(tuple(base[f.name] for f in CONFORMED_SCHEMA.fields))
    return spark.createDataFrame(out, CONFORMED_SCHEMA)


def master(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Master rows; calendar columns follow the given date unless set explicitly."""
    out = []
    for i, r in enumerate(rows):
        d = r.get("date", dt.date(2023, 1, 1))
        base = {
            "transaction_id": f"T{i}", "date": d, "product_name": "Widget", "category": "X", "region": "North",
            "channel": "Online", "quantity": 1, "unit_price": 10.0, "revenue": 10.0, "payment_method": "Cash",
            "customer_id": "C1", "discount_pct": 0.0, "is_returned": 0, "year": d.year, "month": d.month,
            "quarter": (d.month - 1) // 3 + 1, "month_name": d.strftime("%b"), "week": d.isocalendar()[1],
        }
        base.update(r)
        out.append(tuple(base[c] for c in MASTER_COLUMNS))
    return spark.createDataFrame(out, MASTER_SCHEMA)
