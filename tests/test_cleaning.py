"""Cleaning steps and their order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning as C
from tests.helpers import conformed

D = dt.date


def test_region_title_case_literal_case(spark):
    from ledgerline.functions.text import title_case

    df = spark.createDataFrame([("north",), ("SOUTH",), ("East",), ("west",), ("Central",)], "region string")
    assert [r[0] for r in df.select(title_case("region")).collect()] == ["North", "South", "East", "West", "Central"]


def test_missing_revenue_filled_with_category_median(spark):
    rows = [
        {"category": "Electronics", "revenue": 100.0},
        {"category": "Electronics", "revenue": 200.0},
        {"category": "Electronics", "revenue": None},
        {"category": "Books", "revenue": 50.0},
        {"category": None, "revenue": 70.0},
        {"category": None, "revenue": None},
        {"category": "Empty", "revenue": None},
    ]
    out = C.impute_group_median(conformed(spark, rows)).orderBy("line_no").select("revenue").collect()
    assert [r[0] for r in out] == [100.0, 200.0, 150.0, 50.0, 70.0, None, None]


def test_outlier_removed(spark):
    rows = [{"revenue": float(v)} for v in list(range(1, 1001)) + [9_999_999]]
    df = conformed(spark, rows)
    n, cap = C.revenue_cap(df)
    kept = C.trim_upper_quantile(df, cap)
    assert kept.where(F.col("revenue") == 9_999_999).count() == 0
    assert kept.count() == 1000


def test_duplicates_keep_first_in_feed_then_file_order(spark):
    t = dt.datetime(2023, 1, 1)
    rows = [
        {"transaction_id": "A", "revenue": 100.0, "source_rank": 1, "line_no": 1},
        {"transaction_id": "A", "revenue": 300.0, "source_rank": 0, "line_no": 9},
        {"transaction_id": "A", "revenue": 200.0, "source_rank": 0, "line_no": 5, "loaded_at": t + dt.timedelta(days=3)},
        {"transaction_id": "B", "revenue": 200.0},
        {"transaction_id": None, "revenue": 1.0, "line_no": 20},
        {"transaction_id": None, "revenue": 2.0, "line_no": 21},
    ]
    out = {r["transaction_id"]: r["revenue"] for r in C.dedup_keep_first(conformed(spark, rows)).collect()}
    assert out == {"A": 300.0, "B": 200.0, None: 1.0}


def order_case(spark):
    """The nine-row cleaning-order case: each row exercises one step."""
    rows = [
        dict(transaction_id="a", date=D(2023, 1, 1), category="X", revenue=10.0, is_returned=0),
        dict(transaction_id="b", date=None, category="X", revenue=500.0, is_returned=0),
        dict(transaction_id="c", date=D(2023, 4, 1), category="X", revenue=None, is_returned=0),
        dict(transaction_id="d", date=D(2023, 7, 1), category="X", revenue=20.0, is_returned=1),
        dict(transaction_id="d", date=D(2023, 7, 2), category="X", revenue=30.0, is_returned=0),
        dict(transaction_id="e", date=D(2023, 10, 1), category="X", revenue=9000.0, is_returned=0),
        dict(transaction_id="e", date=D(2023, 10, 2), category="X", revenue=40.0, is_returned=0),
        dict(transaction_id="f", date=D(2023, 11, 1), category="Y", revenue=None, is_returned=0),
        dict(transaction_id="g", date=D(2023, 12, 1), category="X", revenue=50.0, is_returned=None),
    ]
    return conformed(spark, rows)


def test_cleaning_order(spark):
    res = C.clean_sales(order_case(spark))
    med = {r["category"]: r["median_revenue"] for r in res.medians.collect()}
    assert med == {"X": 35.0}
    assert res.cap == pytest.approx(8946.3)
    got = {r["transaction_id"]: r["revenue"] for r in res.master.collect()}
    assert got == {"a": 10.0, "c": 35.0, "e": 40.0}
    master = res.master.where(F.col("transaction_id") == "a").first()
    assert (master["year"], master["quarter"], master["month_name"], master["week"]) == (2023, 1, "Jan", 52)


def test_rejects_and_audit_agree(spark):
    union = order_case(spark).selectExpr("*", "'f' AS _file", "line_no AS _row")
    res = C.clean_sales(union)
    rejects = {(r["line_no"], r["reason"]) for r in C.cleaning_rejects(union, res.medians, res.cap).collect()}
    assert rejects == {(2, "no_date"), (4, "returned"), (5, "duplicate"), (6, "above_cap"), (8, "no_revenue"), (9, "returned")}
    audit = C.cleaning_audit(union, res.medians, res.cap, {"online_orders": 0}).first().asDict()
    assert audit["combined_rows"] == 9 and audit["online_rows"] == 9
    assert audit["dated_rows"] == 8
    assert audit["missing_revenue"] == 2 and audit["filled_revenue"] == 1 and audit["unimputable_revenue"] == 1
    assert audit["above_cap"] == 1 and audit["duplicates"] == 1 and audit["returns"] == 2
    assert audit["kept_rows"] == 3 and audit["removed_rows"] == 6
    assert audit["dated_rows"] - audit["unimputable_revenue"] - audit["above_cap"] - audit["duplicates"] - audit["returns"] == audit["kept_rows"]


def test_verbatim_copies_one_kept_one_duplicate(spark):
    rows = [dict(transaction_id="z", revenue=5.0, line_no=1), dict(transaction_id="z", revenue=5.0, line_no=1)]
    union = conformed(spark, rows).withColumn("_file", F.lit("f")).withColumn(
        "_row", F.monotonically_increasing_id())
    res = C.clean_sales(union)
    assert res.master.count() == 1
    reasons = [r["reason"] for r in C.cleaning_rejects(union, res.medians, res.cap).collect()]
    assert reasons == ["duplicate"]


def test_result_independent_of_partitioning(spark):
    base = order_case(spark)
    a = sorted(map(tuple, C.clean_sales(base.repartition(1)).master.collect()))
    b = sorted(map(tuple, C.clean_sales(base.repartition(7)).master.collect()))
    assert a == b
