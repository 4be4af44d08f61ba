"""Conforming raw feeds and round trips through the stores."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.conform import conform_feed
from ledgerline.operators.report import REPORT_SCHEMA, kpi_report
from ledgerline.schema import MASTER_COLUMNS
from ledgerline.sources import stores
from ledgerline.sources.tables import FeedSpec
from tests.helpers import master

RETAIL_MAP = (
    ("transaction_id", "transaction_id"), ("sale_date", "date"), ("item_name", "product_name"),
    ("product_cat", "category"), ("store_region", "region"), ("sales_channel", "channel"),
    ("qty_sold", "quantity"), ("price_each", "unit_price"), ("total_revenue", "revenue"),
    ("payment", "payment_method"), ("cust_id", "customer_id"), ("discount", "discount_pct"),
    ("returned", "is_returned"),
)


def spec(lenient=True, title=("region",), pattern="d/M/yyyy"):
    return FeedSpec("retail_sales", 1, pattern, lenient, title, RETAIL_MAP)


def raw_rows(spark, rows):
    s = spec().raw_schema
    t0 = dt.datetime(2023, 3, 6, 2, 20)
    full = [tuple(r) + (7, i + 1, t0) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, s)


def test_conform_tokens_nan_dates_and_title_case(spark):
    rows = [
        ("ST-1", "5/3/2023", "Lamp", "Home ", "north-east", "Retail Store", 2, 10.0, float("nan"), "NA", " C1 ", 0.1, None),
        ("N/A", "2023-03-05", "", "Books", "SOUTH", "NULL", None, 5.0, 12.5, "Cash", "None", float("nan"), 1),
    ]
    out = conform_feed(raw_rows(spark, rows), spec()).orderBy("line_no").collect()
    a, b = out
    assert a["date"] == dt.date(2023, 3, 5) and a["revenue"] is None and a["payment_method"] is None
    assert a["region"] == "North-East" and a["category"] == "Home " and a["customer_id"] == " C1 "
    assert a["source_rank"] == 1 and a["batch_id"] == 7 and a["is_returned"] is None
    assert b["transaction_id"] is None and b["date"] is None and b["product_name"] is None
    assert b["region"] == "South" and b["channel"] is None and b["discount_pct"] is None and b["customer_id"] is None


def test_strict_feed_fails_on_malformed_date(spark):
    rows = [("ST-1", "2023/13/01", "Lamp", "X", "N", "R", 1, 1.0, 1.0, "Cash", "C", 0.0, 0)]
    strict = spec(lenient=False, title=(), pattern="yyyy/M/d")
    with pytest.raises(Exception, match="malformed"):
        conform_feed(raw_rows(spark, rows), strict).collect()


def test_master_csv_round_trip_binds_by_header(spark, scratch):
    m = master(spark, [
        {"transaction_id": "a", "customer_id": " padded ", "product_name": 'Lamp, "big"', "revenue": 0.1 + 0.2},
        {"transaction_id": "b", "region": None, "quantity": None, "revenue": 1234567.891},
    ])
    path = os.path.join(scratch, "csv")
    stores.write_master_csv(m, path)
    back = stores.read_master_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, m.collect()))
    stores.write_master_csv(m.limit(1), path)
    assert stores.read_master_csv(spark, path).count() == 1
    reordered = os.path.join(scratch, "csv2")
    m.select(*reversed(MASTER_COLUMNS)).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false").csv(reordered)
    again = stores.read_master_csv(spark, reordered)
    assert again.columns == MASTER_COLUMNS
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, m.collect()))


def test_report_json_round_trip(spark, scratch):
    m = master(spark, [{"date": dt.date(2023, 1, 5), "revenue": 100.0}, {"date": dt.date(2023, 3, 5), "revenue": 150.0}])
    report = kpi_report(m)
    path = os.path.join(scratch, "report")
    stores.write_report_json(report, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"mom_growth_pct":null' in text
    back = stores.read_report_json(spark, path, REPORT_SCHEMA).first()
    assert back["total_orders"] == 2 and back["monthly"]["monthly_trend"][1]["mom_growth_pct"] == 50.0
    assert back["stats_tests"]["t_statistic"] is None


def test_partitioned_store(spark, scratch):
    m = master(spark, [{"date": dt.date(2023, 1, 5)}, {"date": dt.date(2023, 11, 5)}, {"date": dt.date(2022, 12, 5)}])
    path = os.path.join(scratch, "parts")
    stores.write_partitioned(m, path, ["year", "quarter"])
    assert sorted(d for d in os.listdir(path) if d.startswith("year=")) == ["year=2022", "year=2023"]
    assert sorted(os.listdir(os.path.join(path, "year=2023"))) == ["quarter=1", "quarter=4"]
    back = spark.read.parquet(path).where((F.col("year") == 2023) & (F.col("quarter") == 4))
    assert back.count() == 1
    assert math.isclose(spark.read.parquet(path).agg(F.sum("revenue")).first()[0], 30.0)
